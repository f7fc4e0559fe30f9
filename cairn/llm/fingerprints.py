"""Document fingerprints that turn edit distance into a count of differing places.

A pointer walks over the characters of a text. At every tick a random bit, drawn once
for each tick and character and shared by all texts, decides whether it moves on. What it points at over
time is the embedded text: after an edit, two walks soon fall into step again, so texts at
a small edit distance agree at most ticks. A fingerprint samples the embedded text at
random ticks. Similar documents are found by bands of these samples and then
checked on whole fingerprints.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cairn.llm.linking import check_groups, classes, components, stars, stored

SAMPLES = 64
PERIOD = 4096
CLASSES = 64
WINDOW = 4
GROUP_CHARS = 3_000_000


def _stays() -> np.ndarray:
    """Ticks that the pointer stays on a character of each class when it arrives at each tick of the period."""
    moves = np.random.default_rng(11).random((CLASSES, PERIOD)) < 0.5
    moves[:, -1] = True
    stays = np.ones((CLASSES, PERIOD), np.int64)
    for tick in range(PERIOD - 2, -1, -1):
        stays[:, tick] = np.where(moves[:, tick], 1, stays[:, tick + 1] + 1)
    return stays.ravel()


def _records() -> list[np.ndarray]:
    """For every sample the rising ticks at which it would be taken as texts grow.

    Each is the place of the smallest of independent random numbers so far, so a text
    of T ticks is sampled at an even random tick below T, and texts of similar length mostly at the same one.
    """
    rng = np.random.default_rng(13)
    records = []
    for _ in range(SAMPLES):
        ticks = [0]
        while ticks[-1] < 1 << 40:
            ticks.append(int(np.ceil((ticks[-1] + 1) / (1 - rng.random()))))
        records.append(np.array(ticks, np.int64))
    return records


_STAYS, _RECORDS = _stays(), _records()


def _walk(classes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, ticks: np.ndarray) -> np.ndarray:
    """The tick at which the pointer leaves each character. All texts take a step at a time."""
    left = np.empty(len(classes), np.int64)
    order = np.argsort(-sizes, kind="stable")
    at, now, sizes = starts[order].copy(), ticks[order].copy(), sizes[order]
    active = np.searchsorted(-sizes, -np.arange(int(sizes[0]) if len(sizes) else 0), side="left")
    for n in active.tolist():
        here = at[:n]
        now = now[:n]
        now += _STAYS[classes[here] + (now & (PERIOD - 1))]
        left[here] = now
        here += 1
    return left


def _codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(t) for t in texts], np.int64)
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    return codes, sizes


def _classes(codes: np.ndarray) -> np.ndarray:
    return ((codes * np.uint32(0x9E3779B1)) >> np.uint32(26)).astype(np.int64) * PERIOD


def _sample(codes: np.ndarray, left: np.ndarray) -> bytes:
    """One byte for each sample: a hash of the characters from the sampled place on."""
    if len(left) == 0:
        return bytes(SAMPLES)
    ticks = np.array([r[np.searchsorted(r, left[-1]) - 1] for r in _RECORDS])
    places = np.searchsorted(left, ticks, side="right")
    value = np.zeros(SAMPLES, np.uint32)
    for j in range(WINDOW):
        there = places + j < len(codes)
        value = (value ^ np.where(there, codes[np.minimum(places + j, len(codes) - 1)], 0)) * np.uint32(0x01000193)
    return ((value * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8).tobytes()


def fingerprints(texts: list[str], tails: list[str] | None = None) -> list[bytes] | tuple[list[bytes], list[bytes]]:
    """Fingerprints of ``texts``, and with ``tails`` also of their edited forms.

    In the edited form the last quarter of a text (rounded down) gives way to its tail; the walk over the part
    that stays is shared.
    """
    own, edited = [None] * len(texts), [None] * len(texts)
    order = sorted(range(len(texts)), key=lambda i: len(texts[i]))
    group: list[int] = []
    held = 0
    for i in [*order, None]:
        if group and (i is None or held + len(texts[i]) > GROUP_CHARS):
            codes, sizes = _codes([texts[k] for k in group])
            starts = np.concatenate([[0], np.cumsum(sizes)])
            left = _walk(_classes(codes), starts[:-1], sizes, np.zeros(len(sizes), np.int64))
            for k, a, b in zip(group, starts[:-1], starts[1:]):
                own[k] = _sample(codes[a:b], left[a:b])
            if tails is not None:
                cuts = starts[1:] - sizes // 4
                new, new_sizes = _codes([tails[k] for k in group])
                new_starts = np.concatenate([[0], np.cumsum(new_sizes)])
                ticks = np.where(cuts > starts[:-1], left[np.maximum(cuts, 1) - 1], 0) if len(left) else np.zeros(len(cuts), np.int64)
                new_left = _walk(_classes(new), new_starts[:-1], new_sizes, ticks)
                for k, a, cut, c, d in zip(group, starts[:-1], cuts, new_starts[:-1], new_starts[1:]):
                    edited[k] = _sample(np.concatenate([codes[a:cut], new[c:d]]), np.concatenate([left[a:cut], new_left[c:d]]))
            group, held = [], 0
        if i is not None:
            group.append(i)
            held += len(texts[i])
    return own if tails is None else (own, edited)


def likeness(a: bytes, b: bytes) -> float:
    """Share of samples on which two fingerprints agree."""
    return float(np.mean(np.frombuffer(a, np.uint8) == np.frombuffer(b, np.uint8)))


def near_duplicates(prints: DataFrame, similarity: float = 0.8, bands: int = 16) -> DataFrame:
    """Classes of (doc_id, fingerprint binary) whose fingerprints agree on this share of samples.

    Returns (doc_id, class_id, links): the smallest id of the class and the number of other
    distinct fingerprints that agree. Candidates share one of ``bands`` bands of
    random samples; every pair of a candidate group is then checked. Null ids count last.
    """
    width = SAMPLES // bands
    nodes = stored(prints.groupBy(F.col("fingerprint").alias("node")).agg(F.min("doc_id").alias("first")), "fingerprints")
    keys = nodes.select("node", F.explode(F.array(*(
        F.xxhash64(F.lit(k), F.substring("node", 1 + k * width, width)) for k in range(bands)))).alias("key"))
    groups = components(stars(keys))
    groups = stored(groups.unionByName(groups.select(F.col("root").alias("node"), "root").distinct()).withColumn("weight", F.lit(1)), "groups")

    def agree(left: pa.Array, right: pa.Array | None) -> np.ndarray:
        a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(len(x), SAMPLES) for x in (left, left if right is None else right))
        same = np.zeros((len(a), len(b)), np.int16)
        for k in range(SAMPLES):
            same += a[:, k, None] == b[None, :, k]
        return same >= similarity * SAMPLES

    links = stored(check_groups(nodes.withColumn("print", F.col("node")), groups, "print", agree), "verified")
    placed = stored(nodes.join(classes(links), "node", "left")
                    .select("node", "first", F.coalesce("root", "node").alias("root"), F.coalesce("links", F.lit(0)).alias("links")), "placed")
    table = placed.join(placed.groupBy("root").agg(F.min("first").alias("class_id")), "root").select("node", "class_id", "links")
    return prints.join(table, F.col("fingerprint") == F.col("node")).select("doc_id", "class_id", "links")


def with_next(docs: DataFrame, buckets: int) -> DataFrame:
    """Rows (bucket, extra, key, doc_id, text), sorted inside partitions so that each text stands before the next one.

    Documents are dealt by ranges of doc_id. The first of every range appears once more, marked
    ``extra``, at the end of the range before it (of the last one, for the very first document).
    """
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                       F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-2 ** 63)).alias("key"))
    shares = [k / buckets for k in range(1, buckets)] or [0.5]
    bounds = np.unique(np.array(docs.agg(F.percentile_approx("key", shares, 10_000)).first()[0] or [], np.int64))

    @F.pandas_udf("int")
    def place(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, keys.to_numpy(), side="right").astype(np.int32))

    firsts = sorted((r.bucket, r.first) for r in docs.select("key").withColumn("bucket", place("key"))
                    .groupBy("bucket").agg(F.min("key").alias("first")).collect())
    starts = np.array([first for _, first in firsts], np.int64)
    before = np.array([bucket for bucket, _ in firsts[-1:] + firsts[:-1]], np.int32)

    @F.pandas_udf("int")
    def also(keys: pd.Series) -> pd.Series:
        at = np.searchsorted(starts, keys.to_numpy(), side="right") - 1
        return pd.Series(np.where(starts[at] == keys.to_numpy(), before[at], -1))

    own = F.struct(place("key").alias("bucket"), F.lit(False).alias("extra"))
    second = F.struct(also("key").alias("bucket"), F.lit(True).alias("extra"))
    return (docs.withColumn("at", F.explode(F.array(own, second))).where("at.bucket >= 0")
            .select("at.bucket", "at.extra", "key", "doc_id", "text")
            .repartition("bucket").sortWithinPartitions("bucket", "extra", "key", "text"))


def edited_fingerprints(docs: DataFrame, buckets: int | None = None) -> DataFrame:
    """Every document's fingerprint beside those of an edited form and of the next document.

    The edited form replaces the last quarter of the text by the beginning of the next document in doc_id
    order, the first document following the last. A null text is empty, null ids
    come first, rows with equal ids are ordered by text. One shuffle of the texts; tasks stream through their ranges.
    """
    buckets = buckets or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            rows = pa.Table.from_batches([batch.select(["extra", "doc_id", "text"])])
            rows = rows if held is None else pa.concat_tables([held, rows])
            held = rows.slice(len(rows) - 1)
            extra, texts = rows.column("extra").to_pylist(), rows.column("text").to_pylist()
            at = [i for i in range(len(rows) - 1) if not extra[i]]
            if not at:
                continue
            own = [texts[i] for i in at]
            tails = [texts[i + 1][:len(texts[i]) // 4] for i in at]
            prints, edited = fingerprints(own, tails)
            wanted = {i + 1 for i in at} - set(at)
            others = dict(zip(at, prints)) | dict(zip(sorted(wanted), fingerprints([texts[i] for i in sorted(wanted)])))
            hashes = [hashlib.sha256((t[:len(t) - len(t) // 4] + tail).encode("utf-8", "replace")).hexdigest()
                      for t, tail in zip(own, tails)]
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id").combine_chunks().take(pa.array(at)), pa.array([len(t) for t in own], pa.int64()),
                pa.array(hashes), pa.array([p.hex() for p in prints]), pa.array([p.hex() for p in edited]),
                pa.array([likeness(a, b) for a, b in zip(prints, edited)]),
                pa.array([likeness(others[i], others[i + 1]) for i in at]),
            ], names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return with_next(docs, buckets).mapInArrow(
        compute, f"doc_id {kind}, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, of their edited forms, and how alike they are."""
    return edited_fingerprints(spark.read.parquet(f"{data_dir}/documents.parquet"))
