"""The best documents for each query by a lexical score, found exactly without scoring every pair.

A document's score for a query is an inner product of sparse vectors. Each task builds ball trees
over its documents: a ball has a centre c and a radius r, so no document in it scores more than
q.c + |q| r for the query q, where |q| counts only the terms found in the ball. The search opens the most
promising ball first and leaves out those that cannot reach a query's best documents. Bounds are computed in
doubles and rounded up by more than their error; scores are integers.

Queries are read in blocks of bounded size, and every block is held against all documents.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cairn.llm.linking import stored

QUERY_BLOCK_CHARS = 2_000_000
TREE_DOCS, TREE_ENTRIES, LEAF_DOCS = 4096, 2_000_000, 64
FIRST_LOOK_DOCS = 20_000
ROUNDING = 1e-9
# Bytes of terms in lower case, all others as spaces. A term is a run of ASCII letters, ASCII digits and non-ASCII characters.
_FOLD = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def text_terms(text: str | None) -> list[bytes]:
    """Terms of a text in order, in UTF-8. Only A to Z are lower-cased; a null text has none."""
    return (text or "").encode().translate(_FOLD).split()


@dataclass
class Queries:
    """Queries as sparse vectors: query k has the entries from ``first[k]`` up to the next query's."""

    first: np.ndarray
    terms: np.ndarray  # term numbers, ascending within a query
    weights: np.ndarray  # term weight times occurrences in the query
    scaled: np.ndarray  # the same over the root of the term weight
    roots: np.ndarray  # root of the weight of every term number
    least: np.ndarray  # a score that at least ``limit`` documents reach
    limit: int


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """For each document its number of terms ``n``, and number and occurrences of those in ``vocabulary``."""
    handle = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = handle.value.get
        for batch in batches:
            found, sizes = [], []
            for text in batch.column("text"):
                words = text_terms(text.as_py())
                sizes.append(len(words))
                found.append(Counter(map(number, words)))
                found[-1].pop(None, None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array([list(c) for c in found], pa.list_(pa.int32())),
                 pa.array([list(c.values()) for c in found], pa.list_(pa.int64()))], names=["doc_id", "n", "terms", "counts"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        count, f"doc_id {kind}, n bigint, terms array<int>, counts array<bigint>")


class BallTree:
    """Documents (row, term, value) in balls, with a bound on the score of every query in every ball."""

    def __init__(self, rows: np.ndarray, terms: np.ndarray, values: np.ndarray, n: int, queries: Queries):
        self.queries, self.bounds, self.children, self.leaves = queries, [], [], {}
        self._grow(np.arange(n), rows, terms, values)
        self.bounds = np.array(self.bounds)

    def _grow(self, docs: np.ndarray, rows: np.ndarray, terms: np.ndarray, values: np.ndarray) -> int:
        """Add the ball of ``docs``, and those inside it; ``rows`` are places in ``docs``."""
        n, ball, roots = len(docs), len(self.bounds), self.queries.roots
        x = values * roots[terms]
        norms = np.bincount(rows, x * x, n)
        centre = np.bincount(terms, x, len(roots)) / n
        far = self._apart(rows, terms, x, norms, centre)
        # The squares may be off by a few units in the last place of the norms.
        radius = math.sqrt(max(0.0, far.max()) + ROUNDING * (norms.max() + centre @ centre))
        at, scaled = centre[self.queries.terms], self.queries.scaled
        products, squares = (np.add.reduceat(v, self.queries.first) for v in (scaled * at, scaled ** 2 * (at > 0)))
        self.bounds.append((products + np.sqrt(squares) * radius) * (1 + ROUNDING))
        self.children.append(None)
        if n <= LEAF_DOCS:
            order = np.argsort(terms, kind="stable")
            self.leaves[ball] = docs, rows[order], terms[order], values[order]
            return ball
        # Halves nearer to one or the other of two documents far apart.
        poles = []
        for _ in range(2):
            pole = np.zeros(len(roots))
            own = rows == far.argmax()
            pole[terms[own]] = x[own]
            far = self._apart(rows, terms, x, norms, pole)
            poles.append(far)
        upper = np.ones(n, bool)
        upper[np.argpartition(poles[0] - poles[1], n // 2)[:n // 2]] = False
        place = np.where(upper, np.cumsum(upper), np.cumsum(~upper)) - 1
        self.children[ball] = tuple(self._grow(docs[side], place[rows[own]], terms[own], values[own])
                                    for side, own in ((s, s[rows]) for s in (~upper, upper)))
        return ball

    @staticmethod
    def _apart(rows: np.ndarray, terms: np.ndarray, x: np.ndarray, norms: np.ndarray, point: np.ndarray) -> np.ndarray:
        """Squared distance of every document to ``point``."""
        return norms - 2 * np.bincount(rows, x * point[terms], len(norms)) + point @ point

    def search(self, query: int, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Scores of the documents in one ball after another: (documents, scores).

        Send back the score that a document must reach from then on.
        """
        q = self.queries
        own = slice(q.first[query], q.first[query + 1] if query + 1 < len(q.first) else None)
        wanted, weights = q.terms[own], q.weights[own]
        open_ = [(-self.bounds[0, query], 0)]
        while open_ and -open_[0][0] >= least:
            ball = heapq.heappop(open_)[1]
            if self.children[ball]:
                for child in self.children[ball]:
                    heapq.heappush(open_, (-self.bounds[child, query], child))
                continue
            docs, rows, terms, values = self.leaves[ball]
            begin, end = np.searchsorted(terms, wanted), np.searchsorted(terms, wanted, "right")
            size = end - begin
            entries = np.arange(size.sum()) + np.repeat(begin - np.cumsum(size) + size, size)
            scores = np.zeros(len(docs), np.int64)
            np.add.at(scores, rows[entries], values[entries] * np.repeat(weights, size))
            least = yield docs, scores


def _search_part(batches: Iterator[pa.RecordBatch], queries: Queries) -> Iterator[pa.RecordBatch]:
    """The best documents of one partition for each query. Its rows come in ascending order of doc_id."""
    least, best, seen = queries.least.copy(), [[] for _ in queries.first], 0
    kind = None
    for batch in batches:
        kind = batch.schema.field("doc_id").type
        sizes = np.diff(batch.column("terms").offsets.to_numpy()).astype(np.int64)
        piece = np.arange(len(sizes)) // TREE_DOCS + np.cumsum(sizes) // TREE_ENTRIES
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(piece)) + 1, [len(sizes)]])
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            if a == b:
                continue
            part = batch.slice(a, b - a)
            terms, counts = (part.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
            rows = np.repeat(np.arange(b - a), sizes[a:b])
            values = 1_000_000_000 * counts // (1000 * counts + 8 * part.column("m").to_numpy()[rows])
            tree = BallTree(rows, terms, values, b - a, queries)
            ids = part.column("doc_id")
            for query in np.flatnonzero(tree.bounds[0] >= least).tolist():
                search = tree.search(query, least[query])
                try:
                    docs, scores = next(search)
                    while True:
                        good = np.flatnonzero(scores >= least[query])
                        if len(good):
                            found = [(-int(scores[i]), seen + int(docs[i]), ids[int(docs[i])].as_py()) for i in good]
                            best[query] = heapq.nsmallest(queries.limit, best[query] + found, key=lambda x: x[:2])
                            if len(best[query]) == queries.limit:
                                least[query] = max(least[query], -best[query][-1][0])
                        docs, scores = search.send(least[query])
                except StopIteration:
                    pass
            seen += b - a
    if kind is not None:
        rows = [(k, doc_id, -score) for k, found in enumerate(best) for score, _, doc_id in found]
        columns = list(zip(*rows)) or [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), pa.array(columns[1], kind), pa.array(columns[2], pa.int64())],
                                         names=["query", "doc_id", "score"])


def _best_of(documents: DataFrame, queries: Queries) -> DataFrame:
    """(query, doc_id, score, rank) of the best documents; equal scores by ascending doc_id."""
    handle = documents.sparkSession.sparkContext.broadcast(queries)
    kind = documents.schema["doc_id"].dataType.simpleString()
    found = documents.sortWithinPartitions("doc_id").mapInArrow(
        lambda batches: _search_part(batches, handle.value), f"query int, doc_id {kind}, score bigint")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= queries.limit)


def _rank_block(docs: DataFrame, texts: list[str], limit: int) -> DataFrame:
    """The best documents for each of ``texts``, which is numbered by ``query``."""
    counted = [Counter(text_terms(text)) for text in texts]
    vocabulary = {term: k for k, term in enumerate(sorted(set().union(*counted)))}
    documents = stored(term_counts(docs, vocabulary), "terms")
    n_docs, n_terms = documents.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    held = np.zeros(len(vocabulary), np.int64)
    for term, count in documents.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = count
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)
    vectors = [sorted((vocabulary[term], count) for term, count in own.items()) for own in counted]
    terms, counts = np.array([entry for own in vectors for entry in own], np.int64).T
    first = np.concatenate([[0], np.cumsum([len(own) for own in vectors])[:-1]])
    roots = np.sqrt(weight)
    queries = Queries(first, terms, weight[terms] * counts, roots[terms] * counts, roots, np.ones(len(texts), np.int64), limit)
    # A document without any of the terms scores 0. The length enters through m, in exact arithmetic.
    m = F.expr(f"25 + cast(75 * cast(n AS decimal(20, 0)) * {n_docs or 0} div {n_terms or 1} AS bigint)")
    documents = documents.where("size(terms) > 0").select("doc_id", m.alias("m"), "terms", "counts")
    if n_docs > 4 * FIRST_LOOK_DOCS:
        # What the best of some documents score, the best of all reach too; so most balls close at once.
        some = _best_of(documents.sample(FIRST_LOOK_DOCS / n_docs, seed=1), queries).where(F.col("rank") == limit)
        for row in some.collect():
            queries.least[row["query"]] = row["score"]
    return _best_of(documents, queries)


def rank_documents(docs: DataFrame, queries: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` best documents (doc_id, text) for each query (item_id, text): (item_id, rank, doc_id, score).

    All documents are ranked; those with score 0 are left out, and equal scores go by ascending doc_id, nulls first.
    A query without terms has no rows. Queries equal in id and text count once; those with the same id and other texts are ranked
    each for itself. Null texts have no terms.

    With N the documents that have terms, df those that hold a term and L the terms of all, a term weighs
    w = floor(1000 ln((2 N + 2) / (2 df + 1))). A document of n terms that holds it tf times gets
    w * (10**9 tf // (1000 tf + 8 m)) for it, where m = 25 + 75 n N // L.
    """
    spark = docs.sparkSession
    queries = queries.select("item_id", F.col("text").cast("string").alias("text")).where("text IS NOT NULL").distinct()
    blocks = 1 + (queries.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_BLOCK_CHARS
    kind = queries.schema["item_id"].dataType.simpleString()
    schema = f"item_id {kind}, rank int, doc_id {docs.schema['doc_id'].dataType.simpleString()}, score bigint"
    result = spark.createDataFrame([], schema)
    for block in range(blocks):
        items = [row for row in queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect() if text_terms(row.text)]
        if items:
            names = spark.createDataFrame([(k, row.item_id) for k, row in enumerate(items)], f"query int, item_id {kind}")
            found = _rank_block(docs, [row.text for row in items], limit)
            result = result.unionByName(found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return result


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that score highest for each benchmark item."""
    docs, items = (spark.read.parquet(f"{data_dir}/{table}.parquet") for table in ("documents", "benchmark"))
    return rank_documents(docs, items)
