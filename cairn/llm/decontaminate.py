"""Find benchmark items that were copied into documents, whole or in reordered pieces.

Greedy string tiling over words: runs of ``least_run`` words shared by a document and
an item are found by their rolling hashes and grown to maximal matches; the longest
match is marked first, then the longest that is left, until no unmarked run remains.
The share of an item's words under tiles is its coverage, whatever order the pieces
have in the document.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cairn.llm.words import shingle_hashes, slices, word_hashes

LEAST_RUN = 5
COVERAGE = 0.5
BLOCK_CHARS = 20_000_000


def tile(item_at: np.ndarray, text_at: np.ndarray, run: int) -> list[tuple[int, int, int]]:
    """Greedy tiles (item start, text start, length) from the starts of all shared runs of ``run`` words.

    Longest first; ties go to the earliest place in the text, then in the item.
    """
    order = np.lexsort((item_at, text_at - item_at))
    item_at, text_at = item_at[order], text_at[order]
    broken = np.flatnonzero((np.diff(text_at - item_at) != 0) | (np.diff(item_at) != 1)) + 1
    starts = np.concatenate([[0], broken])
    lengths = np.diff(np.concatenate([starts, [len(item_at)]])) + run - 1
    heap = [(-int(n), int(t), int(i)) for n, t, i in zip(lengths, text_at[starts], item_at[starts])]
    heapq.heapify(heap)
    item_free = np.ones(int(item_at.max()) + run, bool)
    origin = int(text_at.min())
    text_free = np.ones(int(text_at.max()) - origin + run, bool)
    tiles = []
    while heap:
        size, text_start, item_start = heapq.heappop(heap)
        size = -size
        free = item_free[item_start:item_start + size] & text_free[text_start - origin:text_start - origin + size]
        if free.all():
            tiles.append((item_start, text_start, size))
            item_free[item_start:item_start + size] = text_free[text_start - origin:text_start - origin + size] = False
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[False], free, [False]])))
        for a, b in zip(edges[0::2], edges[1::2]):
            if b - a >= run:
                heapq.heappush(heap, (int(a - b), text_start + int(a), item_start + int(a)))
    return tiles


def _covered(place: np.ndarray, pair: np.ndarray, pairs: int, run: int) -> np.ndarray:
    """Words under runs that start at ``place``, for each of ``pairs`` groups; rows are sorted by group and place, without repeats."""
    gap = np.full(len(place), run, np.int64)
    inner = pair[1:] == pair[:-1]
    gap[:-1][inner] = np.minimum(run, np.diff(place)[inner])
    return np.bincount(pair, weights=gap, minlength=pairs).astype(np.int64)


class _Items:
    """The word runs of one block of benchmark items, ready for look-ups.

    A phrase that many items share finds all of them in each text that holds it. So the runs found in most items are set
    aside, as far as they cover too little of an item to count as its copy: each copy holds one of the other runs, the probes.
    """

    def __init__(self, ids: list, texts: list[str], run: int, coverage: float):
        words, bounds = word_hashes(pa.array(texts, pa.string()))
        grams, at = shingle_hashes(words, bounds, run)
        self.ids, self.sizes = ids, np.diff(bounds)
        self.needed = coverage * self.sizes
        owner = np.repeat(np.arange(len(ids)), np.diff(at))
        long_enough = self.sizes[owner] >= run
        self.grams, self.at = grams, at
        probes = np.flatnonzero(self._probes(owner, run) & long_enough)
        order = probes[np.argsort(grams[probes], kind="stable")]
        self.probe, self.owner = grams[order], owner[order]
        self.mask = np.uint64((1 << max(10, int(len(order)).bit_length() + 5)) - 1)
        self.seen = np.zeros(int(self.mask) + 1, bool)
        self.seen[(self.probe & self.mask).astype(np.int64)] = True

    def _probes(self, owner: np.ndarray, run: int) -> np.ndarray:
        """Runs to look for: those in few items, by the lowest limit at which the others can't make a copy of their item."""
        _, which, counts = np.unique(self.grams, return_inverse=True, return_counts=True)
        common, place = counts[which], np.arange(len(self.grams)) - self.at[owner]
        limit, open_items = np.zeros(len(self.ids), np.int64), np.ones(len(self.ids), bool)
        bound = 1
        while open_items.any():
            aside = np.flatnonzero((common > bound) & open_items[owner])
            fits = open_items & (_covered(place[aside], owner[aside], len(self.ids), run) < np.maximum(self.needed, 1))
            limit[fits], open_items[fits] = bound, False
            bound *= 2
        return common <= limit[owner]

    def candidates(self, grams: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(text, item) of every pair that shares a probe, in order."""
        maybe = np.flatnonzero(self.seen[(grams & self.mask).astype(np.int64)])
        a = np.searchsorted(self.probe, grams[maybe], side="left")
        n = np.searchsorted(self.probe, grams[maybe], side="right") - a
        item = self.owner[np.repeat(a - np.cumsum(n) + n, n) + np.arange(n.sum())]
        pairs = np.unique(text[np.repeat(maybe, n)] * len(self.ids) + item)
        return np.divmod(pairs, max(1, len(self.ids)))


def _search(items: _Items, texts: pa.Array, run: int) -> Iterator[tuple[int, int, float, list]]:
    words, bounds = word_hashes(texts)
    grams, at = shingle_hashes(words, bounds, run)
    last = None
    for text, item in zip(*items.candidates(grams, np.repeat(np.arange(len(texts)), np.diff(at)))):
        if text != last:
            own = grams[at[text]:at[text + 1]]
            order = np.argsort(own, kind="stable")
            own, last = own[order], text
        wanted = items.grams[items.at[item]:items.at[item + 1]]
        a = np.searchsorted(own, wanted, side="left")
        n = np.searchsorted(own, wanted, side="right") - a
        held = np.flatnonzero(n)
        if _covered(held, np.zeros(len(held), np.int64), 1, run)[0] < items.needed[item]:
            continue
        tiles = tile(np.repeat(np.arange(len(n)), n), order[np.repeat(a - np.cumsum(n) + n, n) + np.arange(n.sum())], run)
        covered = sum(t[2] for t in tiles)
        if covered >= items.needed[item]:
            yield int(text), int(item), float(covered / items.sizes[item]), sorted(tiles)


def find_copies(docs: DataFrame, benchmark: DataFrame, least_run: int = LEAST_RUN, coverage: float = COVERAGE,
                block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Rows (doc_id, item_id, coverage, tiles) for every document that holds enough of a benchmark item.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. ``tiles`` lists
    the matches as word positions and length. Items of fewer than ``least_run``
    words are too short to tell from ordinary prose and are not searched; null
    and empty texts hold nothing. Repeated rows on either side each give their own row.

    The benchmark is the stated query set: it is sent to the tasks in blocks of about
    ``block_chars`` characters, each searched in one pass over the documents, so
    it may have any size. Documents are not shuffled.
    """
    benchmark = benchmark.select("item_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    total = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-total // block_chars))
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    id_type, item_type = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType
    schema = (f"doc_id {id_type}, item_id {item_type.simpleString()}, coverage double, "
              "tiles array<struct<item_word: int, text_word: int, words: int>>")
    tile_type = pa.list_(pa.struct([("item_word", pa.int32()), ("text_word", pa.int32()), ("words", pa.int32())]))

    def block(k: int) -> DataFrame:
        rows = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).toPandas()
        items = docs.sparkSession.sparkContext.broadcast(_Items(rows["item_id"].tolist(), rows["text"].tolist(), least_run, coverage))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, piece in slices(batch.column("text")):
                    hits = list(_search(items.value, piece, least_run))
                    if hits:
                        text, item, share, tiles = zip(*hits)
                        yield pa.RecordBatch.from_arrays(
                            [batch.column("doc_id").take(pa.array([start + t for t in text])),
                             pa.array([items.value.ids[i] for i in item]).cast(_arrow_type(item_type)),
                             pa.array(share, pa.float64()),
                             pa.array([[dict(zip(("item_word", "text_word", "words"), t)) for t in x] for x in tiles], tile_type)],
                            names=["doc_id", "item_id", "coverage", "tiles"])

        return docs.mapInArrow(search, schema)

    return reduce(DataFrame.unionByName, [block(k) for k in range(blocks)])


def _arrow_type(kind):
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(kind)


def benchmark_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds at least half of a benchmark passage, with the places."""
    return find_copies(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
