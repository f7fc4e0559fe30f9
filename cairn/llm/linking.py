"""Links between similar items: candidate groups, exact checks in bounded blocks, classes.

The driver never sees links, groups or items; every step is a DataFrame. No step
writes the pairs of a group as rows: a group becomes a star of links to its
smallest member, and exact checks return one row per item.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, functions as F

from cairn.session import scratch_path

BLOCK_ITEMS = 1500
BLOCK_WEIGHT = 1_500_000


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared scratch folder and read it back.

    Later steps then neither repeat the work nor lose it with an executor.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stars(keys: DataFrame) -> DataFrame:
    """Links (node, other) from each member of a group to the group's smallest member.

    ``keys`` has a row (node, key) for each group an item is in. The smallest
    member comes from a partial aggregate, and the join back may split a hot key.
    """
    smallest = keys.groupBy("key").agg(F.min("node").alias("other"), F.max("node").alias("_last"))
    smallest = smallest.where("other != _last").drop("_last")
    return keys.join(smallest, "key").where("node != other").select("node", "other").distinct()


def slot_bitmap(slots: DataFrame, bits: int) -> Broadcast:
    """A bitmap of ``2 ** bits`` bits with the bits in column ``slot`` set, sent to every task."""
    words = (slots.select(F.shiftright("slot", 6).alias("word"), "slot").groupBy("word")
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("set")).toPandas())
    bitmap = np.zeros(1 << (bits - 6), np.int64)
    bitmap[words["word"]] = words["set"]
    return slots.sparkSession.sparkContext.broadcast(bitmap)


def in_bitmap(bitmap: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Which of ``slots`` are set."""
    return (bitmap[slots >> 6] >> (slots & 63)) & 1 > 0


def occurs(column: str, members: DataFrame, bits: int = 26) -> Column:
    """A condition that holds for every row whose ``column`` occurs in ``members``, and for few others.

    It tests one bit of a bitmap of fixed size (8 MB at most) that goes to every task.
    """
    slot = F.shiftrightunsigned(F.xxhash64(column), 64 - bits)
    handle = slot_bitmap(members.select(slot.alias("slot")), bits)

    @F.pandas_udf("boolean")
    def there(slots: pd.Series) -> pd.Series:
        return pd.Series(in_bitmap(handle.value, slots.to_numpy()))

    return there(slot)


def likely(column: str, members: DataFrame, bits: int = 26) -> Callable[[DataFrame], DataFrame]:
    """A filter by :func:`occurs`, so that a following join shuffles little more than its matches. The join still decides."""
    found = occurs(column, members, bits)
    return lambda rows: rows.where(found)


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (node, other): one row (node, root) per linked node.

    The root is the component's smallest node. Each turn ties every neighbour of a
    node to the smallest node near it (first the larger neighbours, then the
    smaller ones), so long chains shrink by a constant factor each time.
    """
    links = stored(links.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
                   .where("node != other").distinct(), "links")
    while not _all_stars(links):
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        low = both.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))
        up = both.where("other > node").join(low, "node").select(F.col("other").alias("node"), F.col("low").alias("other"))
        low = up.groupBy("node").agg(F.min("other").alias("low"))
        down = up.join(low, "node").where("other != low").select(F.col("other").alias("node"), F.col("low").alias("other"))
        links = stored(down.unionByName(low.withColumnRenamed("low", "other")).distinct(), "links")
    return links.withColumnRenamed("other", "root")


def _all_stars(links: DataFrame) -> bool:
    """Whether every node has one link and no node that has one is linked to."""
    ends = links.select(F.explode(F.array(
        F.struct(F.col("node").alias("end"), F.lit(1).alias("out"), F.lit(0).alias("into")),
        F.struct(F.col("other").alias("end"), F.lit(0).alias("out"), F.lit(1).alias("into")))).alias("e")).select("e.*")
    return ends.groupBy("end").agg(F.sum("out").alias("out"), F.max("into").alias("into")).where("out + into > 1 and out > 0").isEmpty()


def classes(links: DataFrame) -> DataFrame:
    """Class and number of links of every linked node, from :func:`check_groups`: (node, root, links).

    A group checked in one task has its classes already; those of split groups are
    joined over all their tasks.
    """
    joined = components(links.where("split").select("node", "other"))
    found = links.groupBy("node").agg(F.sum("links").alias("links"), F.min(F.when(~F.col("split"), F.col("other"))).alias("whole"))
    return found.join(joined, "node", "left").select("node", F.coalesce("whole", "root", "node").alias("root"), "links")


def _grouped(batches: Iterator[pa.RecordBatch], by: str) -> Iterator[pa.Table]:
    """Consecutive rows with equal ``by`` values as one table each; the rows arrive sorted."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        key = batch.column(by).to_numpy(zero_copy_only=False)
        cuts = np.concatenate([[0], np.flatnonzero(key[1:] != key[:-1]) + 1, [len(key)]])
        for a, b in zip(cuts[:-1], cuts[1:]):
            if held and held[-1].column(by)[0].as_py() != key[a]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(int(a), int(b - a)))
    if held:
        yield pa.Table.from_batches(held)


def _local_roots(linked: np.ndarray) -> np.ndarray:
    """Smallest index each row reaches in a symmetric boolean matrix."""
    n = len(linked)
    label = np.arange(n)
    near = linked | np.eye(n, dtype=bool)
    while True:
        lowest = np.where(near, label, n).min(axis=1)
        lowest = lowest[lowest]
        if (lowest == label).all():
            return label
        label = lowest


def check_groups(items: DataFrame, groups: DataFrame, payload: str,
                 compare: Callable[[pa.Array, pa.Array | None], np.ndarray]) -> DataFrame:
    """Exact links inside candidate groups: rows (node, other, links, split).

    ``items`` holds (node, payload), ``groups`` (node, root, weight). ``compare``
    gets the payloads of one or two blocks and returns a boolean matrix of links.
    A group above ``BLOCK_ITEMS`` items or ``BLOCK_WEIGHT`` weight is dealt into
    blocks, and every pair of its blocks is checked in a task of its own, so
    memory stays bounded and no link is lost. For each node, ``links`` are the
    nodes found similar to it there and ``other`` is a node of the same class;
    :func:`classes` adds them up. ``split`` marks groups of several blocks.
    """
    sizes = groups.groupBy("root").agg(F.ceil(F.greatest(
        F.count("*") / F.lit(float(BLOCK_ITEMS)), F.sum("weight") / F.lit(float(BLOCK_WEIGHT)))).cast("int").alias("blocks"))
    placed = (groups.join(sizes, "root")
              .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
              .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("node", "block", (F.col("block") == F.col("with")).alias("inner"), (F.col("blocks") > 1).alias("split"),
                      F.xxhash64("root", F.least("block", "with"), F.greatest("block", "with")).alias("task")))
    rows = (items.join(placed, "node").select("task", "inner", "split", "block", "node", F.col(payload).alias("payload"))
            .repartition("task").sortWithinPartitions("task", "block", "node"))

    def run(batches):
        for group in _grouped(batches, "task"):
            group = group.combine_chunks()
            node, data = (group.column(c).combine_chunks() if isinstance(group.column(c), pa.ChunkedArray)
                          else group.column(c) for c in ("node", "payload"))
            block = group.column("block").to_numpy()
            n = len(block)
            cut = int(np.searchsorted(block, block[0], side="right"))
            linked = np.zeros((n, n), bool)
            if group.column("inner")[0].as_py():
                linked[:] = compare(data, None)
                np.fill_diagonal(linked, False)
            elif cut < n:
                across = compare(data.slice(0, cut), data.slice(cut))
                linked[:cut, cut:], linked[cut:, :cut] = across, across.T
            counts = linked.sum(axis=1)
            keep = np.flatnonzero(counts)
            if len(keep):
                roots = _local_roots(linked)
                yield pa.RecordBatch.from_arrays(
                    [node.take(pa.array(keep)), node.take(pa.array(roots[keep])), pa.array(counts[keep], pa.int64()),
                     group.column("split").slice(0, len(keep)).combine_chunks()],
                    names=["node", "other", "links", "split"])

    kind = items.schema["node"].dataType.simpleString()
    return rows.mapInArrow(run, f"node {kind}, other {kind}, links bigint, split boolean")
