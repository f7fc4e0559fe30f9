"""Mix sources to target weights by repeating each document a random number of times.

How often a document appears follows a Poisson distribution whose mean is its source's
target repetition rate. The draw inverts the distribution at a number hashed from the
document, so it is the same on every run and in every retried task. All steps are
DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cairn.llm.linking import stored


def poisson_steps(rate: Column) -> Column:
    """Cumulative Poisson probabilities P(0), P(0..1), ... far enough that the rest is below double precision."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 30).cast("int")
    start = F.struct((-rate).alias("log"), F.exp(-rate).alias("sum"), F.array(F.exp(-rate)).alias("all"))

    def add(state, k):
        log = state["log"] + F.log(rate) - F.log(k.cast("double"))
        total = state["sum"] + F.exp(log)
        return F.struct(log.alias("log"), total.alias("sum"), F.concat(state["all"], F.array(total)).alias("all"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), last), start, add, lambda state: state["all"])).otherwise(
        F.array(F.lit(1.0)))


def uniform(*values: Column, seed: int) -> Column:
    """A number in [0, 1) hashed from ``values``."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *values), 11) / F.lit(float(2 ** 53))


def repetition_rates(docs: DataFrame, source: str = "source", text: str = "text", weights: DataFrame | None = None,
                     temperature: float = 0.7, epochs: float = 1.0) -> DataFrame:
    """Target repetition rate of each source: rows (key, rate).

    ``weights`` holds (source, weight); a source that it lacks gets none of the mix.
    Without it a source weighs its size in characters to the power ``temperature``,
    which raises small sources. Rates are such that the mix has ``epochs`` times the characters of
    ``docs``. A null source is a source of its own; sources without text weigh 0.
    """
    sizes = docs.groupBy(F.col(source).alias("key")).agg(
        F.coalesce(F.sum(F.length(F.col(text).cast("string"))), F.lit(0)).alias("size")).where("size > 0")
    if weights is None:
        weighed = sizes.withColumn("weight", F.pow("size", F.lit(temperature)))
    else:
        given = weights.select(F.col("source").alias("_source"), F.col("weight").cast("double").alias("weight"))
        weighed = sizes.join(given, F.col("key").eqNullSafe(F.col("_source"))).drop("_source").where("weight > 0")
    weighed = stored(weighed, "source-sizes")
    total = weighed.agg(F.sum("weight")).first()[0] or 1.0
    size = sizes.agg(F.sum("size")).first()[0] or 0
    return weighed.select("key", (F.col("weight") / total * (epochs * size) / F.col("size")).alias("rate"))


def mix(docs: DataFrame, source: str = "source", text: str = "text", key: str = "doc_id", seed: int = 1,
        weights: DataFrame | None = None, temperature: float = 0.7, epochs: float = 1.0, with_place: bool = False) -> DataFrame:
    """``docs`` with every row repeated (or left out) to meet the target weights, in random order.

    The columns stay as they are, whatever their names. Repeated rows are drawn
    alike. Rows of a source without weight or text do not appear. ``with_place`` adds each row's place in
    the random order as a last column, under a name that ``docs`` does not have, for steps that lose the order of rows.
    """
    rates = stored(repetition_rates(docs, source, text, weights, temperature, epochs)
                   .select("key", poisson_steps(F.col("rate")).alias("steps")), "rates")
    rows = docs.select(F.struct("*").alias("row"), F.col(source).alias("from"),
                       F.xxhash64(F.lit(seed), F.col(key), F.col(text)).alias("mark"))
    drawn = rows.join(rates, F.col("from").eqNullSafe(F.col("key"))).select("row", "mark", F.size(
        F.filter("steps", lambda step: step <= uniform(F.col("mark"), seed=seed))).alias("times"))
    copies = (drawn.where("times > 0").select("row", "mark", F.explode(F.sequence(F.lit(1), "times")).alias("copy"))
              .select("row", F.xxhash64("mark", "copy").alias("place")))
    mixed = copies.repartition("place").sortWithinPartitions("place")
    if not with_place:
        return mixed.select("row.*")
    name = "_place"
    while name in {c.lower() for c in docs.columns}:
        name = "_" + name
    return mixed.select("row.*", F.col("place").alias(name))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of all sources, small sources raised by a temperature of 0.7, in random order."""
    return mix(spark.read.parquet(f"{data_dir}/documents.parquet"))
