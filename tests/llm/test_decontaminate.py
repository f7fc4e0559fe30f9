import random

import numpy as np
import pyarrow as pa
import pytest

from cairn.llm import decontaminate


def _brute_tiles(item, text, run):
    """Greedy tiling by trying every pair of places again after each mark."""
    free_i, free_t, tiles = [True] * len(item), [True] * len(text), []
    while True:
        best = None
        for i in range(len(item)):
            for t in range(len(text)):
                n = 0
                while (i + n < len(item) and t + n < len(text) and item[i + n] == text[t + n]
                       and free_i[i + n] and free_t[t + n]):
                    n += 1
                if n >= run and (best is None or (-n, t, i) < best):
                    best = (-n, t, i)
        if best is None:
            return sorted(tiles)
        n, t, i = -best[0], best[1], best[2]
        tiles.append((i, t, n))
        free_i[i:i + n], free_t[t:t + n] = [False] * n, [False] * n


def test_tiles_match_brute_force():
    rng = random.Random(4)
    for _ in range(60):
        item = [rng.choice("abc") for _ in range(rng.randint(4, 14))]
        text = [rng.choice("abc") for _ in range(rng.randint(4, 30))]
        pairs = [(i, t) for i in range(len(item) - 2) for t in range(len(text) - 2) if item[i:i + 3] == text[t:t + 3]]
        want = _brute_tiles(item, text, 3)
        got = decontaminate.tile(*map(np.array, zip(*pairs)), 3) if pairs else []
        assert sorted(got) == want


def test_finds_whole_and_reordered_copies_only(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(5))
    items = [[word() for _ in range(20)] for _ in range(6)]
    prose = lambda n: [word() for _ in range(n)]
    texts = {
        1: prose(50) + items[0] + prose(50),
        2: items[1][10:] + prose(30) + items[1][:10],
        3: prose(10) + items[2][:8] + prose(10),
        4: prose(2000),
        5: [w.upper() + "," for w in items[3]] * 3 + items[4],
    }
    docs = spark.createDataFrame([(k, " ".join(v), "x") for k, v in texts.items()] + [(6, None, None), (7, "", "")],
                                 "doc_id long, text string, item_id string")
    bench = spark.createDataFrame([(i, " ".join(v)) for i, v in enumerate(items)] + [(90, None), (91, "of the"), (None, " ".join(items[5]))],
                                  "item_id int, text string")
    want = {(1, 0, 1.0), (2, 1, 1.0), (5, 3, 1.0), (5, 4, 1.0)}
    assert {(r.doc_id, r.item_id, r.coverage) for r in decontaminate.find_copies(docs, bench).collect()} == want
    assert {(r.doc_id, r.item_id, r.coverage) for r in decontaminate.find_copies(docs, bench, block_chars=200).collect()} == want
    assert decontaminate.find_copies(docs, bench.limit(0)).count() == 0
    assert decontaminate.find_copies(docs.limit(0), bench).count() == 0


@pytest.mark.parametrize("coverage", [0.3, 0.5, 1.0])
def test_common_phrases_hide_no_copy(coverage):
    """Items made of few phrases, so that most runs occur in many items, against tiling every pair."""
    rng = random.Random(7)
    phrases = [[f"w{rng.randrange(40)}" for _ in range(rng.randint(2, 6))] for _ in range(12)]
    build = lambda n: [w for _ in range(n) for w in rng.choice(phrases)]
    items, texts = [build(rng.randint(1, 4)) for _ in range(40)], [build(rng.randint(0, 9)) for _ in range(40)]
    want = set()
    for t, text in enumerate(texts):
        for i, item in enumerate(items):
            covered = sum(n for _, _, n in _brute_tiles(item, text, 3))
            if len(item) >= 3 and covered >= coverage * len(item):
                want.add((t, i, covered / len(item)))
    block = decontaminate._Items(list(range(len(items))), [" ".join(x) for x in items], 3, coverage)
    found = decontaminate._search(block, pa.array([" ".join(x) for x in texts]), 3)
    assert want and {(t, i, share) for t, i, share, _ in found} == want


def test_shared_question_phrase_makes_no_candidates():
    phrase = "which of the following statements about this is most accurate"
    items = [phrase + "".join(f" a{i}x{k}" for k in range(30)) for i in range(500)]
    block = decontaminate._Items(list(range(500)), items, 5, 0.5)
    texts = pa.array([phrase + " and more prose of our own", items[3]])
    assert [(t, i, share) for t, i, share, _ in decontaminate._search(block, texts, 5)] == [(1, 3, 1.0)]
    words, bounds = decontaminate.word_hashes(texts)
    grams, at = decontaminate.shingle_hashes(words, bounds, 5)
    assert len(block.candidates(grams, np.repeat([0, 1], np.diff(at)))[0]) == 1
