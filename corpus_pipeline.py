"""From raw documents to a training set: filter, deduplicate, decontaminate, mix, tokenize.

Each stage takes all documents that the stage before it kept. ``run`` writes every
stage's result under the shared scratch folder, so a later stage never repeats an
earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cairn.llm import decontaminate, jaccard, linking, mixing, tokens, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents scored below 0.5 by the toxicity classifier; it learns from the labelled ones among them."""
    model = toxicity.fit_on_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.score_texts(docs, model, score_column="_toxicity").where("_toxicity < 0.5").drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates: the one with the smallest doc_id."""
    return jaccard.without_duplicates(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage. The text alone decides, so doc_id may be null or repeated."""
    mark = F.unhex(F.md5(F.col("text").cast("string")))
    found = decontaminate.find_copies(docs.select(mark.alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    found = linking.stored(found.select(F.col("doc_id").alias("_leak")).distinct(), "leaks")
    return docs.join(found, mark == found["_leak"], "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated to the target weights of their sources, in random order; the last column holds their place."""
    return mixing.mix(docs, with_place=True)


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document in the mix's random order, read back from the token files."""
    return tokens.token_dataset(docs, order=docs.columns[-1])


STAGES = [
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("mixing sources to target weights", mix_sources),
    ("token-ID / binary output", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the token data set."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = linking.stored(stage(spark, docs, sf_dir), "pipeline")
    return docs
