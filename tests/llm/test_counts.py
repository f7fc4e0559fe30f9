import math
import os
import random

from cairn.llm import counts


def _best(word, scores, byte):
    """Every split of a word, tried one by one."""
    if not word:
        return 0.0, 0
    found = []
    for n in range(1, len(word) + 1):
        if word[:n] in scores:
            rest = _best(word[n:], scores, byte)
            found.append((scores[word[:n]] + rest[0], 1 + rest[1]))
    width = len(word[0].encode())
    rest = _best(word[1:], scores, byte)
    found.append((byte * width + rest[0], width + rest[1]))
    return max(found, key=lambda x: x[0])


def test_counts_match_all_splits():
    rng = random.Random(8)
    pieces = {counts.SPACE} | {"".join(rng.choice("abc") for _ in range(rng.randint(1, 4))) for _ in range(30)} | {counts.SPACE + "ab"}
    scores = {p: -rng.random() * 9 for p in sorted(pieces)}
    table = counts.WordCounts(scores)
    words = ["".join(rng.choice("abcé") for _ in range(rng.randint(1, 9))) for _ in range(200)]
    table.learn(set(words))
    for word in words:
        assert table[word] == _best(counts.SPACE + word, scores, table.byte)[1]


def test_documents(spark):
    scores = counts.unigram_scores(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert math.isclose(sum(map(math.exp, scores.values())), 1, rel_tol=1e-9)
    rows = [(1, "the the\n the"), (2, None), (3, ""), (None, "the"), (4, "x" * 5000)]
    got = {r.doc_id: r.n_tokens for r in counts.count_tokens(
        spark.createDataFrame(rows, "doc_id long, text string"), scores).collect()}
    assert (got[1], got[2], got[3], got[None]) == (3, 0, 0, 1) and got[4] > 0
    assert counts.count_tokens(spark.createDataFrame([], "doc_id long, text string"), scores).count() == 0
