"""Two tables met block by block, for searches that compare every row with every other.

Each block travels as one row that holds an Arrow table, and is written once. A task reads one block of either side, so neither
the disk for a search nor the memory of a task grows with the number of blocks that meet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.session import cut_lineage


def packed(rows: DataFrame, key: str, size: int) -> DataFrame:
    """``rows`` dealt by ``key`` into blocks of about ``size`` rows: one row ``(block)`` for each that isn't empty."""
    count = max(1, -(-rows.count() // size))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if held:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, held[0].schema, options=pa.ipc.IpcWriteOptions(compression="lz4")) as out:
                for batch in held:
                    out.write_batch(batch)
            yield pa.RecordBatch.from_pydict({"block": pa.array([sink.getvalue().to_pybytes()], pa.binary())})

    return cut_lineage(rows.repartition(count, key).mapInArrow(pack, "block binary"))


def meet(queries: DataFrame, items: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """What ``search`` returns for every block of queries with every block of items."""
    pairs = queries.select(F.col("block").alias("query")).hint("shuffle_replicate_nl").crossJoin(items.select(F.col("block").alias("item")))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query, item in zip(batch.column("query"), batch.column("item")):
                sides = (pa.ipc.open_stream(side.as_buffer()).read_all() for side in (query, item))
                yield from search(*sides).to_batches()

    return pairs.mapInArrow(each, schema)
