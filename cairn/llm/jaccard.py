"""Join of documents whose sets of word n-grams overlap, found with a MinHash LSH forest.

Every text gets one MinHash signature per tree. Sorted by signature, the texts of a
tree form a prefix trie: texts below one node share that prefix. The search starts
at the full depth and shortens the prefix until pairs at the threshold are found
with the target recall. Candidates are then compared exactly on their whole n-gram
sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cairn.llm.linking import check_groups, classes, components, likely, stars, stored
from cairn.llm.words import mix, shingle_hashes, slices, word_hashes

TREES = 16
DEPTH = 8


def prefix_depth(similarity: float, recall: float, trees: int = TREES, depth: int = DEPTH) -> int:
    """Longest prefix at which ``trees`` tries find a pair of this similarity with the target recall.

    One MinHash value agrees with probability ``similarity``, a prefix of d values
    with its d-th power.
    """
    while depth > 1 and 1 - (1 - similarity ** depth) ** trees < recall:
        depth -= 1
    return depth


def signature_keys(texts: pa.Array, size: int, trees: int, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Trie prefixes of each text as one 64-bit key per tree (n x trees), and n-gram counts.

    Texts without words get keys of zero and a count of 0.
    """
    grams, bounds = shingle_hashes(*word_hashes(texts), size)
    counts = np.diff(bounds)
    full = np.flatnonzero(counts)
    keys = np.zeros((len(texts), trees), np.uint64)
    if len(full) == 0:
        return keys, counts
    starts = bounds[:-1][full]
    factors = np.random.default_rng(7).integers(1, 2**63, (trees, depth), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for t in range(trees):
        key = np.full(len(full), t + 1, np.uint64)
        for factor in factors[t]:
            key = mix(key ^ np.minimum.reduceat(grams * factor, starts))
        keys[full, t] = key
    return keys, counts


def _gram_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    grams, bounds = shingle_hashes(*word_hashes(texts), size)
    return [np.unique(grams[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]


def similar_sets(left: pa.Array, right: pa.Array | None, size: int, similarity: float) -> np.ndarray:
    """Boolean matrix of text pairs whose n-gram sets have at least this Jaccard similarity."""
    sets = _gram_sets(left, size) + (_gram_sets(right, size) if right is not None else [])
    lengths = np.array([len(s) for s in sets])
    n, split = len(sets), len(left)
    everything = np.concatenate(sets)
    owner = np.repeat(np.arange(n), lengths)
    order = np.argsort(everything, kind="stable")
    everything, owner = everything[order], owner[order]
    column = np.concatenate([[0], np.cumsum(everything[1:] != everything[:-1])]) if len(everything) else owner
    shared = np.bincount(column)[column] > 1 if len(column) else column.astype(bool)
    owner, column = owner[shared], column[shared]
    column = np.concatenate([[0], np.cumsum(column[1:] != column[:-1])]) if len(column) else column
    rows, cols = (split, n) if right is None else (split, n - split)
    common = np.zeros((rows, split if right is None else cols), np.float32)
    width = max(256, 8_000_000 // n)  # columns of the incidence matrix held at once
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        held = np.zeros((n, int(column[b - 1]) - start + 1), np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        common += held[:split] @ (held if right is None else held[split:]).T
    other = lengths if right is None else lengths[split:]
    union = lengths[:split, None] + other[None, :] - common
    return (common >= similarity * union) & (common > 0)


def linked_texts(texts: DataFrame, size: int = 5, similarity: float = 0.8, recall: float = 0.99,
                 trees: int = TREES) -> DataFrame:
    """Texts that are similar to another text: rows (node, root, links).

    ``texts`` holds (node, text) with one node per distinct text; rows may repeat.
    ``root`` names the class, ``links`` counts the similar texts.
    """
    depth = prefix_depth(similarity, recall, trees)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, piece in slices(batch.column("text")):
                keys, counts = signature_keys(piece, size, trees, depth)
                listed = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(piece) + 1, dtype=np.int32) * trees), pa.array(keys.view(np.int64).ravel()))
                yield pa.RecordBatch.from_arrays([batch.column("node").slice(start, len(piece)), pa.array(counts), listed],
                                                 names=["node", "weight", "keys"])

    signed = stored(texts.mapInArrow(sign, "node binary, weight bigint, keys array<bigint>").where("weight > 0")
                    .groupBy("node").agg(F.first("weight").alias("weight"), F.first("keys").alias("keys")), "signatures")
    groups = components(stars(signed.select("node", F.explode("keys").alias("key"))))
    groups = groups.unionByName(groups.select(F.col("root").alias("node"), "root").distinct())
    members = stored(groups.join(signed.select("node", "weight"), "node"), "members")
    chosen = likely("node", members)(texts).join(members.select("node"), "node", "left_semi").dropDuplicates(["node"])
    links = stored(check_groups(chosen, members, "text", lambda a, b: similar_sets(a, b, size, similarity)), "verified")
    return classes(links)


def _node(text_column: str):
    return F.unhex(F.md5(F.coalesce(F.col(text_column).cast("string"), F.lit(""))))


def _placed(docs: DataFrame, id_column: str, text_column: str, options: dict) -> DataFrame:
    """Every distinct text with its class, its links and its smallest id: (node, root, links, first)."""
    texts = docs.select(_node(text_column).alias("node"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    linked = linked_texts(texts, **options)
    firsts = docs.select(_node(text_column).alias("node"), F.col(id_column).alias("id")).groupBy("node").agg(F.min("id").alias("first"))
    return stored(firsts.join(linked, "node", "left").select(
        "node", F.coalesce("root", "node").alias("root"), F.coalesce("links", F.lit(0)).alias("links"), "first"), "placed")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """Class of near-duplicates and number of similar texts for every document.

    Returns one row per input row: the id, ``class_id`` (smallest id of its class) and
    ``links`` (other distinct texts with a Jaccard similarity at the threshold). The
    options are those of :func:`linked_texts`.

    Equal texts are one class even when they have no words; a null text equals the
    empty one. Texts of fewer words than an n-gram are compared as a single n-gram.
    A class whose ids are all null has a null ``class_id``.
    """
    placed = _placed(docs, id_column, text_column, options)
    classes = placed.groupBy("root").agg(F.min("first").alias("class_id"))
    table = placed.join(classes, "root").select("node", "class_id", "links")
    rows = docs.select(_node(text_column).alias("node"), F.col(id_column).alias("id"))
    return rows.join(table, "node").select(F.col("id").alias(id_column), "class_id", "links")


def without_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """One row of every class of near-duplicates, the one with the smallest id, with all its columns.

    Null ids are taken only where a class has no other. Among rows that repeat both
    id and text one stays.
    """
    placed = _placed(docs, id_column, text_column, options)
    kept = placed.groupBy("root").agg(F.min(F.struct(F.col("first").isNull(), "first", "node")).alias("kept")).select(
        F.col("kept.node").alias("kept_node"), F.col("kept.first").alias("kept_id"))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), _node(text_column).alias("node"))
    return (rows.join(kept, (F.col("node") == F.col("kept_node")) & F.col("id").eqNullSafe(F.col("kept_id")), "left_semi")
            .dropDuplicates(["node"]).select("row.*"))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
