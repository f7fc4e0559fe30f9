"""Jobs over a book corpus (table ``book_files``, one row per text file):
capped word counts, size profiles, distinct-word estimates and term vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import cluster as CL
from cairn.operators import sampling
from cairn.operators import text as T
from cairn.operators.median_clusters import median_clusters
from cairn.operators.windows import dense_rank_values
from cairn.session import cut_lineage
from cairn.sources.files import read_table

MIN_COUNT = 3
CAP = 800


def load(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "book_files")


def capped_counts(tokens: DataFrame, word: str = "word", min_count: int = MIN_COUNT, cap: int = CAP) -> DataFrame:
    """Counts above ``min_count``, saturated at ``cap`` (a frequent word stays)."""
    return (
        tokens.groupBy(word).agg(F.count(F.lit(1)).alias("count"))
        .filter(F.col("count") > min_count)
        .select(word, F.least(F.col("count"), F.lit(cap)).cast("long").alias("count"))
    )


def word_count(spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT, cap: int = CAP) -> DataFrame:
    """Word frequencies over all books, numbers folded to one token, capped, rare words dropped."""
    words = load(spark, data_dir).select(F.explode(T.word_tokens(F.col("text"))).alias("word"))
    return capped_counts(words, "word", min_count, cap)


def book_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Characters, lines, tokens and distinct tokens of each book, computed per row."""
    text = F.col("text")
    toks = T.word_tokens(text)
    breaks = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))
    lines = F.when(F.length(text) == 0, F.lit(0)).otherwise(
        breaks + F.when(text.endswith("\n"), F.lit(0)).otherwise(F.lit(1)))
    return load(spark, data_dir).select(
        "name", F.length(text).cast("long").alias("chars"), lines.cast("long").alias("lines"),
        F.size(toks).cast("long").alias("tokens"), F.size(F.array_distinct(toks)).cast("long").alias("distinct_tokens"))


def distinct_terms_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of the distinct tokens of each book (mergeable sketch)."""
    words = load(spark, data_dir).select("name", F.explode_outer(T.word_tokens(F.col("text"))).alias("word"))
    return words.groupBy("name").agg(F.approx_count_distinct("word", rsd).cast("long").alias("distinct_words"))


def term_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(name, term, count)`` of lowercased runs of Unicode letters or digits."""
    terms = load(spark, data_dir).select("name", F.explode(T.regex_tokens(F.col("text"), T.LETTERS_DIGITS))
                                         .alias("term"))
    return terms.groupBy("name", "term").agg(F.count(F.lit(1)).alias("count"))


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per book and term: count, tf = count / terms in the book, tfidf = tf * ln(N / df);
    ``term_id`` numbers the corpus dictionary from 0 in code-point order."""
    n_docs = load(spark, data_dir).count()
    counts = term_table(spark, data_dir)
    lengths = counts.groupBy("name").agg(F.sum("count").alias("_len"))
    df = counts.groupBy("term").agg(F.count(F.lit(1)).alias("_df"))
    # term-level facts (frequency and dictionary id) meet the counts in one join
    terms = dense_rank_values(df.select("term"), "term", "term_id").join(df, "term")
    return (
        counts.join(lengths, "name").join(terms, "term")
        .select("name", "term", F.col("term_id").cast("int"), "count",
                (F.col("count") / F.col("_len")).alias("tf"),
                (F.col("count") / F.col("_len") * F.log(F.lit(float(n_docs)) / F.col("_df"))).alias("tfidf"))
    )


def dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The term dictionary: ``(term_id, term, df)``."""
    df = term_table(spark, data_dir).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return dense_rank_values(df.select("term"), "term", "term_id").join(df, "term").select(
        F.col("term_id").cast("int"), "term", "df")


def write_word_count(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Word and capped count as tab-separated text."""
    from cairn.sources.files import write_table
    write_table(word_count(spark, data_dir), out_dir, "tsv")


def write_vectors(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """The term dictionary and the named sparse TF and TF-IDF vectors per book."""
    from cairn.sources.files import write_table
    write_table(dictionary(spark, data_dir), f"{out_dir}/dictionary", "parquet")
    vec = tfidf_vectors(spark, data_dir).groupBy("name").agg(
        F.map_from_entries(F.collect_list(F.struct("term_id", "tf"))).alias("tf"),
        F.map_from_entries(F.collect_list(F.struct("term_id", "tfidf"))).alias("tfidf"))
    write_table(vec, f"{out_dir}/vectors", "parquet")


def book_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF vectors of the books that have terms, long form ``(name, term, w)``."""
    return tfidf_vectors(spark, data_dir).select("name", "term", F.col("tfidf").alias("w"))


def kmeans_result(spark: SparkSession, data_dir: str, k: int = 5, measure: str = "cosine",
                  max_rounds: int = 20, tol: float = 0.1) -> CL.KMeansResult:
    return CL.kmeans(book_vectors(spark, data_dir), "name", k, measure, max_rounds, tol)


def kmeans_clusters(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Cosine k-means of the book TF-IDF vectors: each book's cluster and distance to its centre."""
    res = kmeans_result(spark, data_dir, k)
    return res.assignments.select("name", F.col("cluster").cast("int"), "distance")


def manhattan_clusters(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each book's cluster and distance by the Manhattan distance of TF-IDF vectors, around median centres."""
    return median_clusters(book_vectors(spark, data_dir), "name", k).assignments


def write_manhattan_clusters(spark: SparkSession, data_dir: str, out_dir: str, k: int = 10) -> None:
    """Those clusters as ``assignments`` and their ``centres`` (cluster, term, weight)."""
    from cairn.sources.files import write_table
    result = median_clusters(book_vectors(spark, data_dir), "name", k)
    write_table(result.assignments, f"{out_dir}/assignments", "parquet")
    write_table(result.centroids.withColumnRenamed("w", "weight"), f"{out_dir}/centres", "parquet")


def cluster_top_terms(spark: SparkSession, data_dir: str, k: int = 5, n: int = 20) -> DataFrame:
    """Size and the twenty heaviest centroid terms of each book cluster."""
    return CL.top_terms(kmeans_result(spark, data_dir, k), n)


def cluster_sweep(spark: SparkSession, data_dir: str, ks=range(1, 11), measures=("cosine", "euclidean")) -> DataFrame:
    """Inter- and intra-cluster density of k-means for each k and distance, to choose k."""
    configs = [(int(k), m) for m in measures for k in ks]
    res = CL.kmeans_sweep(book_vectors(spark, data_dir), "name", configs)
    rows = [(m, k, c, inter, intra) for k, m, c, inter, intra in res]
    return spark.createDataFrame(rows, "measure string, k int, clusters int, inter_density double, "
                                       "intra_density double")


def canopy_seeds(spark: SparkSession, data_dir: str, t2: float = 0.9, group: int = 500, seed: int = 42) -> DataFrame:
    """Canopy centres of the book vectors (cosine), to seed k-means.

    Books are visited in a seeded order; one becomes a centre if no earlier centre is
    within ``t2``. Returns each book with its nearest centre and distance. A book without
    any term of weight has no direction, so both are null.
    """
    vec = book_vectors(spark, data_dir)
    norm = vec.groupBy("name").agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("_n"))
    unit = cut_lineage(vec.join(norm, "name").filter(F.col("_n") > 0).select(
        F.col("name").alias("key"), "term", (F.col("w") / F.col("_n")).alias("w"), sampling.seeded_hash("name", seed).alias("h")))
    centres = cut_lineage(CL.canopy_centres(unit, t2, group))
    ids = dense_rank_values(centres.select("key"), "key", "canopy").withColumnRenamed("key", "centre")
    best = (CL.canopy_products(unit, centres).join(ids, "centre").groupBy("key")
            .agg(F.min(F.struct((F.lit(1.0) - F.col("dot")).alias("distance"), "canopy")).alias("best")))
    return load(spark, data_dir).select("name").join(best.withColumnRenamed("key", "name"), "name", "left").select(
        "name", F.col("best.canopy").cast("int").alias("canopy"), "best.distance")


# ----------------------------------------------------------- reference SQL
# DuckDB statements over a view named book_files.

_TOKENS = (r"list_transform(list_filter(regexp_split_to_array(lower(regexp_replace(text, '[!-/:-@\[-`{-~]', '', 'g')), "
           r"'\s+'), lambda t: t <> ''), lambda t: CASE WHEN regexp_matches(t, '[0-9]') THEN 'NOMBER' ELSE t END)")

WORD_COUNT_SQL = f"""
WITH w AS (SELECT unnest({_TOKENS}) AS word FROM book_files)
SELECT word, CAST(least(count(*), 800) AS BIGINT) AS count FROM w GROUP BY word HAVING count(*) > 3
"""

BOOK_PROFILE_SQL = f"""
SELECT name, CAST(length(text) AS BIGINT) AS chars,
  CAST(CASE WHEN length(text) = 0 THEN 0 ELSE length(text) - length(replace(text, chr(10), ''))
       + CASE WHEN suffix(text, chr(10)) THEN 0 ELSE 1 END END AS BIGINT) AS lines,
  CAST(len(toks) AS BIGINT) AS tokens, CAST(len(list_distinct(toks)) AS BIGINT) AS distinct_tokens
FROM (SELECT name, text, {_TOKENS} AS toks FROM book_files)
"""

TFIDF_VECTORS_SQL = r"""
WITH t AS (SELECT name, unnest(regexp_extract_all(lower(text), '[\p{L}\p{Nd}]+')) AS term FROM book_files),
c AS (SELECT name, term, count(*) AS count FROM t GROUP BY name, term),
l AS (SELECT name, sum(count) AS len FROM c GROUP BY name),
d AS (SELECT term, count(*) AS df FROM c GROUP BY term),
ids AS (SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_id FROM d),
n AS (SELECT count(*) AS n FROM book_files)
SELECT c.name, c.term, ids.term_id, c.count, c.count / l.len AS tf, c.count / l.len * ln(n.n / d.df) AS tfidf
FROM c JOIN l USING (name) JOIN d USING (term) JOIN ids USING (term), n
"""
