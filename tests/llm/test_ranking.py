import math
import random
import re
from collections import Counter

import pytest

from cairn.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def score_all(docs, items, limit):
    """Every document scored for every item."""
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for t, df in held.items()}
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, own in counts:
            m = 25 + 75 * sum(own.values()) * n_docs // max(1, n_terms)
            score = sum(weight[t] * (10**9 * own[t] // (1000 * own[t] + 8 * m)) for t in terms(text) if t in own)
            if score:
                scores.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:limit], 1)]
    return sorted(out)


@pytest.mark.parametrize("first_look, block", [(20_000, 2_000_000), (50, 400)])
def test_ranks_equal_a_full_search(spark, monkeypatch, first_look, block):
    monkeypatch.setattr(ranking, "FIRST_LOOK_DOCS", first_look)
    monkeypatch.setattr(ranking, "QUERY_BLOCK_CHARS", block)
    rng = random.Random(2)
    word = lambda: rng.choice(["a", "B", "é", "x9", *(f"w{int(rng.paretovariate(0.6)) % 400}" for _ in range(9))])
    docs = [(i, rng.choice([", ", "\n"]).join(word() for _ in range(rng.choice([0, 1, 5, 40, 300])))) for i in range(500)]
    docs += [(1000 + i, docs[7][1]) for i in range(300)] + [(2000, None), (2001, "...")]
    items = [(i, " ".join(word() for _ in range(rng.randrange(1, 30)))) for i in range(30)] + [(98, "!"), (99, "nowhere")]
    got = ranking.rank_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
                                 spark.createDataFrame([*items, items[0], (97, None)], "item_id long, text string"), limit=7)
    assert sorted(map(tuple, got.collect())) == score_all(docs, items, 7)


def test_balls_that_cannot_win_stay_closed():
    import numpy as np
    n, each = 2048, 20
    rows, topic = np.repeat(np.arange(n), each), np.repeat(np.arange(n) % 16, each)
    found = np.random.default_rng(3).integers(0, 30, n * each) + 30 * topic
    entries = np.unique(np.stack([rows, found]), axis=1)
    roots = np.full(480, 80.0)
    query = ranking.Queries(np.array([0]), np.arange(10), np.full(10, 6400), np.full(10, 80.0), roots, np.ones(1, np.int64), 10)
    tree = ranking.BallTree(entries[0], entries[1], np.full(entries.shape[1], 500_000), n, query)
    opened, best, search = 0, [], tree.search(0, 1)
    docs, scores = next(search)
    try:
        while True:
            opened += 1
            best = sorted([*best, *scores.tolist()])[-10:]
            docs, scores = search.send(max(1, best[0]))
    except StopIteration:
        pass
    assert opened < len(tree.leaves) / 2


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranking.rank_documents(docs, items).count() == 0
    assert ranking.rank_documents(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0
