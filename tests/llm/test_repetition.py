import hashlib
import random

import numpy as np
import pytest

from cairn.llm import repetition


def all_runs(words):
    """Runs by comparing all words for every period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            if end > at and length >= max(repetition.LEAST_LENGTH, 2 * period):
                found.setdefault((at, length), period)
            at = end + (end == at)
    return sorted((at, length, period) for (at, length), period in found.items())


def loops(rng, size, letters):
    """Random words with a few passages repeated back to back."""
    words = [f"w{rng.randrange(letters)}" for _ in range(size)]
    for _ in range(rng.randrange(3) if size else 0):
        at, period = rng.randrange(size), rng.randrange(1, size // 3 + 2)
        for i in range(at + period, min(size, at + period * rng.randrange(2, 6) + rng.randrange(period))):
            words[i] = words[i - period]
    return words


def test_runs_equal_a_full_comparison():
    rng = random.Random(1)
    texts = [loops(rng, rng.choice([0, 1, 11, 12, 13, 24, 60, 150, 400]), rng.choice([1, 2, 3, 60])) for _ in range(500)]
    runs, collapsed = repetition.text_runs([" ".join(words).encode() for words in texts])
    assert sum(map(len, runs)) > 300
    for words, own, short in zip(texts, runs, collapsed):
        want = all_runs(words)
        assert list(map(tuple, own.tolist())) == want
        gone = {i for at, length, period in want for i in range(at + period, at + length)}
        assert short.decode() == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_long_texts_of_one_word_and_of_long_periods():
    texts = [["a"] * 100_000, [f"w{i % 7000}" for i in range(50_000)], ["x"] * 20 + [str(i) for i in range(30_000)]]
    runs, _ = repetition.text_runs([" ".join(words).encode() for words in texts])
    assert [r.tolist() for r in runs] == [[[0, 100_000, 1]], [[0, 50_000, 7000]], [[0, 20, 1]]]


def test_documents_with_odd_rows(spark):
    text = " a  b\tc\n" * 6
    docs = spark.createDataFrame([(1, text, 5), (1, text, 5), (None, None, 6), (3, "", 7), (4, " \n", 8)], "doc_id long, text string, runs int")
    got = repetition.periodic_runs(docs)
    assert got.columns == ["doc_id", "runs", "collapsed"]
    rows = sorted(repetition.summarize_runs(got).collect(), key=lambda r: r.doc_id or 0)
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert tuple(rows[0]) == (None, 0, None, None, None, None, sha(""), sha(""))
    assert tuple(rows[1]) == tuple(rows[2]) == (1, 1, 0, 18, 3, 6000, sha("0,18,3\n"), sha(" a b c"))
    assert repetition.periodic_runs(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size", [16, 32, 64])
def test_transform_is_inverted_exactly(size):
    there, _, back = repetition._transforms(size)
    assert ((there @ back) % repetition.PRIME == np.eye(size)).all()
