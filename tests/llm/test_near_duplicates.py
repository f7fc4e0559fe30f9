import random

import pyarrow as pa
import pytest

from cairn.llm import jaccard
from cairn.llm.linking import components
from cairn.llm.words import shingle_hashes, word_hashes


def _grams(text, size=5):
    words = "".join(c if c.isalnum() or ord(c) > 127 else " " for c in (text or "").lower()).split()
    if 0 < len(words) < size:
        return {tuple(words)}
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def _corpus(seed=3):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdefgh") for _ in range(4)) for _ in range(800)]
    texts = []
    for _ in range(60):
        words = [rng.choice(vocabulary) for _ in range(rng.choice([3, 40, 120, 300]))]
        texts.append(" ".join(words))
        for _ in range(rng.choice([0, 0, 1, 3])):
            other = list(words)
            for _ in range(rng.choice([0, 1, 2, 8])):
                other[rng.randrange(len(other))] = rng.choice(vocabulary)
            texts.append(" ".join(other))
    return texts + [None, "", "", "!!!", "One word", "one, WORD!", "été à Paris", "ÉTÉ à paris"]


def _expected(texts, ids):
    distinct = sorted({t or "" for t in texts})
    sets = {t: _grams(t) for t in distinct}
    near = {t: [u for u in distinct if u != t and sets[t] and sets[u]
                and len(sets[t] & sets[u]) >= 0.8 * len(sets[t] | sets[u])] for t in distinct}
    root = {}
    for t in distinct:
        todo = [t]
        while todo:
            u = todo.pop()
            if u not in root:
                root[u] = t
                todo += near[u]
    lowest = {}
    for t, i in zip(texts, ids):
        r = root[t or ""]
        lowest[r] = min(lowest.get(r, i), i)
    return {i: (lowest[root[t or ""]], len(near[t or ""])) for t, i in zip(texts, ids)}


def test_words_and_shingles_depend_on_words_alone():
    texts = pa.array(["Ab cd, ef", "x AB CD ef gh", None, "", "ab"])
    words, bounds = word_hashes(texts)
    assert list(bounds) == [0, 3, 8, 8, 8, 9]
    assert words[0] == words[4] == words[8] and words[2] == words[6] and len(set(words[:3])) == 3
    grams, at = shingle_hashes(words, bounds, 3)
    assert list(at) == [0, 1, 4, 4, 4, 5]
    assert grams[0] == grams[2]


def test_components_match_union_find(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(60)] + [(rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(250)]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "node long, other long")).collect()}
    assert got == {x: find(x) for x in parent if find(x) != x}


@pytest.mark.parametrize("block", [1500, 7])
def test_classes_and_links_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr("cairn.llm.linking.BLOCK_ITEMS", block)
    texts = _corpus()
    ids = list(range(100, 100 + len(texts)))
    docs = spark.createDataFrame(list(zip(ids, texts, ["x"] * len(ids))), "doc_id long, text string, root string")
    got = {r.doc_id: (r.class_id, r.links) for r in jaccard.near_duplicates(docs, trees=40).collect()}
    assert got == _expected(texts, ids)


def test_empty_table_and_repeated_or_null_ids(spark):
    assert jaccard.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    same = "one two three four five six seven"
    docs = spark.createDataFrame([(1, same, 7), (1, same, 7), (None, same, 8), (2, same.upper(), 9), (None, "alone", 9), (3, None, 9), (4, "", 9)],
                                 "doc_id long, text string, node int")
    rows = sorted(map(tuple, jaccard.near_duplicates(docs).collect()), key=str)
    assert rows == sorted([(1, 1, 1), (1, 1, 1), (None, 1, 1), (2, 1, 1), (None, None, 0), (3, 3, 0), (4, 3, 0)], key=str)
    kept = jaccard.without_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, same, 7), (None, "alone", 9), (3, None, 9)], key=str)


def test_prefix_shortens_until_recall_is_met():
    assert jaccard.prefix_depth(0.8, 0.99) == 6
    assert jaccard.prefix_depth(0.99, 0.99) == 8
