"""Clusters of sparse vectors by Manhattan distance, around centres of medians.

Vectors are stored long, as ``(key, term, w)`` with weights of 0 or more; an absent term has weight 0. The distance of a
vector and a centre is the sum of both totals, corrected at the terms they share, so only those meet in a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.operators.cluster import KMeansResult
from cairn.operators.sampling import seeded_hash
from cairn.session import cut_lineage, stored

ROUNDING = 1e-9
STEPS = 64  # ranges of weights for each factor of e, among which medians are looked up


def median_centres(vectors: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """Median weight of every term over the members of each cluster, zeros included: (cluster, term, w), no zeros listed.

    Counting weights by ranges shows which range holds the middle; only its weights are ranked, so no task sees all of a term.
    """
    sizes = members.groupBy("cluster").agg(F.count("*").alias("_size"))
    cells = [F.col("cluster"), F.col("term"), F.floor(F.log("w") * -STEPS).alias("_range")]
    weights = vectors.where("w > 0").join(members.select(key, "cluster"), key).select(*cells, "w")
    lower = Window.partitionBy("cluster", "term").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    first, second = F.floor((F.col("_size") + 1) / 2), F.floor(F.col("_size") / 2) + 1  # middle ranks from the top, equal if the size is odd
    middle = (weights.groupBy("cluster", "term", "_range").agg(F.count("*").alias("_n"))
              .withColumn("_before", F.coalesce(F.sum("_n").over(lower), F.lit(0))).join(F.broadcast(sizes), "cluster")
              .where((F.col("_before") < second) & (F.col("_before") + F.col("_n") >= first))
              .select("cluster", "term", "_range", "_before", first.alias("_first"), second.alias("_second")))
    rank = F.col("_before") + F.row_number().over(Window.partitionBy("cluster", "term", "_range").orderBy(F.col("w").desc()))
    ranked = weights.join(middle, ["cluster", "term", "_range"]).withColumn("_rank", rank)
    share = (F.col("_rank") == F.col("_first")).cast("int") + (F.col("_rank") == F.col("_second")).cast("int")
    return ranked.where(share > 0).groupBy("cluster", "term").agg((F.sum(F.col("w") * share) / 2).alias("w"))


def centre_distances(vectors: DataFrame, books: DataFrame, centres: DataFrame, key: str, k: int) -> DataFrame:
    """``books`` (key, total, ...) with ``distances``, an array of the distance to each of the centres 0 to k - 1."""
    totals = dict(centres.groupBy("cluster").agg(F.sum("w")).collect())
    wide = centres.groupBy("term").agg(*[F.sum(F.when(F.col("cluster") == c, F.col("w")).otherwise(0.0)).alias(f"_c{c}") for c in range(k)])

    def saved(c: Column) -> Column:
        return F.sum(F.abs(F.col("w") - c) - F.col("w") - c)

    shared = vectors.join(wide, "term").groupBy(key).agg(*[saved(F.col(f"_c{c}")).alias(f"_c{c}") for c in range(k)])
    return books.join(shared, key, "left").withColumn("distances", F.array(*[
        F.greatest(F.lit(0.0), F.col("total") + F.lit(float(totals.get(c, 0.0))) + F.coalesce(f"_c{c}", F.lit(0.0)))
        for c in range(k)])).drop(*[f"_c{c}" for c in range(k)])


def median_clusters(vectors: DataFrame, key: str, k: int, delta: float = 0.1, seed: int = 42) -> KMeansResult:
    """``k`` clusters, or one per distinct vector if there are fewer; none is empty.

    Starts from ``k`` distinct vectors drawn by a seeded hash. Every round moves each vector to its nearest centre and takes
    medians again, until none is more than ``delta`` nearer to another centre than to its own. Each round lowers the summed
    distance, so the rounds end. A cluster that loses all its members gets the vector farthest from its centre.
    A vector whose weights are all 0 takes part; distances and centres belong to the members returned.
    """
    vectors = stored(vectors.select(key, "term", "w"), "vectors")
    content = F.bit_xor(F.when(F.col("w") > 0, F.xxhash64("term", "w")))
    books = stored(vectors.groupBy(key).agg(F.sum("w").alias("total"), F.coalesce(content, F.lit(0)).alias("content"))
                   .withColumn("place", seeded_hash(key, seed)), "totals")
    vectors = vectors.where("w > 0")
    drawn = books.groupBy("content").agg(F.min(F.struct("place", key)).alias("first")).orderBy("first").limit(k)
    seeds = [row["first"][key] for row in drawn.collect()]
    k = len(seeds)
    if k == 0:
        none = books.select(key, F.lit(0).alias("cluster"), "total").withColumnRenamed("total", "distance")
        return KMeansResult(none, vectors.select(F.lit(0).alias("cluster"), "term", "w"), {}, 0)
    number = F.array_position(F.array(*[F.lit(s) for s in seeds]), F.col(key)).cast("int") - 1
    centres = cut_lineage(vectors.where(F.col(key).isin(seeds)).select(number.alias("cluster"), "term", "w"))
    nearest = (F.array_position("distances", F.array_min("distances")) - 1).cast("int")
    members = cut_lineage(centre_distances(vectors, books, centres, key, k).withColumn("cluster", nearest).drop("distances"))
    rounds = 0
    while True:
        rounds += 1
        centres = cut_lineage(median_centres(vectors, members, key))
        own = F.get("distances", F.col("cluster"))
        placed = cut_lineage(centre_distances(vectors, members, centres, key, k).withColumn("distance", own)
                             .withColumn("gain", own - F.array_min("distances")))
        found = placed.groupBy("cluster").agg(F.count("*").alias("n"), F.max("gain").alias("gain"),
                                              F.max(F.struct("distance", "place", key)).alias("farthest")).collect()
        sizes = {row["cluster"]: row["n"] for row in found}
        empty = set(range(k)) - set(sizes)
        if empty:
            farthest = max((row["farthest"] for row in found), key=lambda r: (r["distance"], r["place"]))
            moved = F.when(F.col(key) == F.lit(farthest[key]), F.lit(min(empty))).otherwise(F.col("cluster"))
        elif max(row["gain"] for row in found) <= delta:
            return KMeansResult(placed.select(key, "cluster", "distance"), centres, sizes, rounds)
        else:
            moved = F.when(F.col("gain") > ROUNDING, nearest).otherwise(F.col("cluster"))
        members = placed.withColumn("cluster", moved).drop("distances", "distance", "gain")
