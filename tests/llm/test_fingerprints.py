import hashlib
import random

from cairn.llm import fingerprints as fp


def _text(rng, n):
    return "".join(rng.choice("abcdefghijklm nopé") for _ in range(n))


def _walk(text):
    """One character after the other, as the embedding is defined."""
    tick, left = 0, []
    for code in fp._codes([text])[0]:
        tick += int(fp._STAYS[int(fp._classes(code.reshape(1))[0]) + tick % fp.PERIOD])
        left.append(tick)
    return left


def test_batched_walk_equals_single_steps(monkeypatch):
    rng = random.Random(2)
    texts = ["", "a"] + [_text(rng, rng.randrange(400)) for _ in range(30)]
    monkeypatch.setattr(fp, "GROUP_CHARS", 900)
    import numpy as np
    assert fp.fingerprints(texts) == [fp._sample(fp._codes([t])[0], np.array(_walk(t), np.int64)) for t in texts]


def test_small_edits_keep_fingerprints_alike():
    rng = random.Random(3)
    alike, apart = [], []
    for _ in range(40):
        text = _text(rng, 3000)
        at = rng.randrange(2500)
        near, far = fp.fingerprints([text[:at] + "xyz" + text[at + 1:], _text(rng, 3000)])
        own = fp.fingerprints([text])[0]
        alike.append(fp.likeness(own, near))
        apart.append(fp.likeness(own, far))
    assert sorted(alike)[len(alike) // 4] > 0.8 and max(apart) < 0.2


def test_edited_forms(spark):
    rng = random.Random(4)
    rows = [(i * 3 % 97, _text(rng, rng.choice([0, 1, 3, 4, 90, 700]))) for i in range(97)] + [(500, None), (501, "é🙂" * 20)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, bucket int").repartition(5)
    for buckets in (1, 7):
        got = {r.doc_id: r for r in fp.edited_fingerprints(docs, buckets).collect()}
        assert len(got) == len(rows)
        ordered = [(i, t or "") for i, t in sorted(rows)]
        for (i, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
            n = len(text) // 4
            edited = text[:len(text) - n] + following[:n]
            own, other, after = fp.fingerprints([text, edited, following])
            assert got[i].n_chars == len(text) and got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
            assert (got[i].fingerprint, got[i].edited_fingerprint) == (own.hex(), other.hex())
            assert (got[i].near_edited, got[i].near_next) == (fp.likeness(own, other), fp.likeness(own, after))


def test_empty_single_and_repeated_ids(spark):
    schema = "doc_id long, text string"
    assert fp.edited_fingerprints(spark.createDataFrame([], schema), 3).count() == 0
    assert fp.edited_fingerprints(spark.createDataFrame([(5, "one text")], schema), 3).first().near_next == 1
    assert fp.edited_fingerprints(spark.createDataFrame([(1, "b"), (1, "a"), (1, "a"), (None, None)], schema), 3).count() == 4


def test_bands_find_what_brute_force_finds(spark):
    rng = random.Random(6)
    prints = []
    for _ in range(30):
        base = bytes(rng.randrange(256) for _ in range(fp.SAMPLES))
        for _ in range(rng.choice([1, 2, 4])):
            other = bytearray(base)
            for k in rng.sample(range(fp.SAMPLES), rng.choice([0, 3, 9])):
                other[k] = rng.randrange(256)
            prints.append(bytes(other))
    got = {r.doc_id: (r.class_id, r.links) for r in fp.near_duplicates(
        spark.createDataFrame([(i, bytearray(p)) for i, p in enumerate(prints)], "doc_id long, fingerprint binary")).collect()}
    links = {i: len({q for q in prints if q != p and fp.likeness(p, q) >= 0.8}) for i, p in enumerate(prints)}
    assert {i: n for i, (_, n) in got.items()} == links
    assert all(got[i][0] == got[j][0] for i, p in enumerate(prints) for j, q in enumerate(prints) if fp.likeness(p, q) >= 0.8)
