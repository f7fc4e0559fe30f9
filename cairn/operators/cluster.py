"""k-means and canopy clustering of sparse vectors stored long: ``(key, term, w)``.

Distances need only dot products and norms, so an assignment step is one join
of the documents with the centroid table on ``term`` and one aggregate per
``(document, cluster)``. The centroid table holds k rows per term at most and is
checkpointed every round, so plans do not grow with the number of rounds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.operators import sampling
from cairn.session import cut_lineage


@dataclass
class KMeansResult:
    assignments: DataFrame   # key, cluster, distance
    centroids: DataFrame     # cluster, term, w
    sizes: dict[int, int]
    rounds: int


def _norms(vectors: DataFrame, key: str) -> DataFrame:
    return vectors.groupBy(key).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("_norm"))


def _distances(vectors: DataFrame, norms: DataFrame, centroids: DataFrame, key: str, measure: str) -> DataFrame:
    """``(key, cluster, distance)`` for every document and every centroid."""
    cnorm = centroids.groupBy("cluster").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("_cn"))
    dots = (
        vectors.join(centroids.withColumnRenamed("w", "_cw"), "term")
        .groupBy(key, "cluster").agg(F.sum(F.col("w") * F.col("_cw")).alias("_dot"))
    )
    clusters = [r["cluster"] for r in cnorm.select("cluster").collect()]  # k ids
    all_pairs = norms.select(key, "_norm", F.explode(F.array(*[F.lit(c) for c in clusters])).alias("cluster"))
    full = all_pairs.join(F.broadcast(cnorm), "cluster").join(dots, [key, "cluster"], "left").fillna(0.0, ["_dot"])
    if measure == "cosine":
        sim = F.coalesce(F.try_divide(F.col("_dot"), F.col("_norm") * F.col("_cn")), F.lit(0.0))
        dist = F.lit(1.0) - sim
    else:
        d2 = F.col("_norm") * F.col("_norm") + F.col("_cn") * F.col("_cn") - F.lit(2.0) * F.col("_dot")
        dist = F.sqrt(F.greatest(d2, F.lit(0.0)))
    return full.select(key, "cluster", dist.alias("distance"))


def _assign(dist: DataFrame, key: str) -> DataFrame:
    best = F.min_by(F.struct("cluster", "distance"), F.struct("distance", "cluster"))
    return dist.groupBy(key).agg(best.alias("_b")).select(key, F.col("_b.cluster").alias("cluster"),
                                                            F.col("_b.distance").alias("distance"))


def _means(vectors: DataFrame, assign: DataFrame, key: str) -> DataFrame:
    sizes = assign.groupBy("cluster").agg(F.count(F.lit(1)).alias("_size"))
    sums = vectors.join(assign.select(key, "cluster"), key).groupBy("cluster", "term").agg(F.sum("w").alias("_s"))
    return sums.join(F.broadcast(sizes), "cluster").select("cluster", "term", (F.col("_s") / F.col("_size")).alias("w"))


def _seed_centroids(vectors: DataFrame, norms: DataFrame, key: str, k: int, measure: str, seed: int) -> DataFrame:
    """Deterministic farthest-point seeding: the first seed is the document with
    the smallest seeded hash; each next seed is the document farthest from the
    seeds so far (ties by hash)."""
    keys = norms.select(key, sampling.seeded_hash(key, seed).alias("_h")).cache()
    first = keys.orderBy("_h").first()[key]
    chosen = [first]
    centroids = vectors.filter(F.col(key) == F.lit(first)).select(F.lit(0).alias("cluster"), "term", "w")
    for c in range(1, k):
        dist = _distances(vectors, norms, centroids, key, measure)
        nearest = dist.groupBy(key).agg(F.min("distance").alias("d")).join(keys, key)
        cand = nearest.filter(~F.col(key).isin(chosen)).orderBy(F.col("d").desc(), F.col("_h")).first()
        if cand is None:
            break
        chosen.append(cand[key])
        centroids = centroids.unionByName(
            vectors.filter(F.col(key) == F.lit(cand[key])).select(F.lit(c).alias("cluster"), "term", "w"))
    return cut_lineage(centroids)


def kmeans(vectors: DataFrame, key: str, k: int, measure: str = "cosine", max_rounds: int = 20,
           tol: float = 0.1, seed: int = 42) -> KMeansResult:
    """Lloyd's k-means; a centroid is the mean of its members' vectors.

    Stops when no centroid moves more than ``tol`` (in the chosen distance) or
    after ``max_rounds``. Assignments and distances are reported against the
    final centroids, which are the means of the final members.
    """
    vectors = vectors.select(key, "term", "w").cache()
    norms = _norms(vectors, key).cache()
    n_docs = norms.count()
    k = min(k, n_docs)
    centroids = _seed_centroids(vectors, norms, key, k, measure, seed)
    rounds = 0
    for rounds in range(1, max_rounds + 1):
        assign = _assign(_distances(vectors, norms, centroids, key, measure), key)
        new = cut_lineage(_means(vectors, assign, key))
        moved = _centroid_shift(centroids, new, measure)
        centroids = new
        if moved <= tol:
            break
    assign = cut_lineage(_assign(_distances(vectors, norms, centroids, key, measure), key))
    final = cut_lineage(_means(vectors, assign, key))
    dist = _distances(vectors, norms, final, key, measure)
    out = assign.select(key, "cluster").join(dist, [key, "cluster"])
    sizes = {r["cluster"]: r["n"] for r in assign.groupBy("cluster").agg(F.count(F.lit(1)).alias("n")).collect()}
    return KMeansResult(out, final, sizes, rounds)


def _centroid_shift(old: DataFrame, new: DataFrame, measure: str) -> float:
    o = old.withColumnRenamed("w", "_o")
    n = new.withColumnRenamed("w", "_n")
    j = o.join(n, ["cluster", "term"], "full").fillna(0.0, ["_o", "_n"])
    per = j.groupBy("cluster").agg(
        F.sum(F.col("_o") * F.col("_n")).alias("dot"), F.sum(F.col("_o") ** 2).alias("oo"),
        F.sum(F.col("_n") ** 2).alias("nn"), F.sum((F.col("_o") - F.col("_n")) ** 2).alias("dd"))
    rows = per.collect()
    if not rows:
        return 0.0
    if measure == "cosine":
        vals = [1.0 - (r["dot"] / np.sqrt(r["oo"] * r["nn"]) if r["oo"] > 0 and r["nn"] > 0 else 0.0) for r in rows]
    else:
        vals = [float(np.sqrt(r["dd"])) for r in rows]
    return float(max(vals))


def top_terms(result: KMeansResult, n: int = 20) -> DataFrame:
    """Size and the ``n`` heaviest centroid terms of each cluster."""
    from cairn.operators.text import top_k_per_group
    top = top_k_per_group(result.centroids, ["cluster"], [F.col("w").desc(), F.col("term")], n, spread="term")
    spark = result.centroids.sparkSession
    sizes = spark.createDataFrame([(int(c), int(s)) for c, s in result.sizes.items()], "cluster int, size bigint")
    return top.join(F.broadcast(sizes), "cluster").select(
        F.col("cluster").cast("int"), "size", "rank", "term", F.col("w").alias("weight"))


def _spread(values: np.ndarray) -> float | None:
    if len(values) == 0:
        return None
    lo, hi = values.min(), values.max()
    if hi == lo:
        return None
    return float((values.mean() - lo) / (hi - lo))


def densities(result: KMeansResult, key: str, measure: str) -> tuple[float | None, float | None]:
    """Inter-cluster density: ``(mean - min) / (max - min)`` of the pairwise distances
    among centroids (undefined for fewer than three clusters). Intra-cluster
    density: the same spread of members' distances to their own centroid,
    averaged over clusters where it is defined."""
    c = result.centroids
    # k x k centroid dot products: a join on term of the (k rows per term) centroid table.
    dots = (c.alias("a").join(c.alias("b"), "term")
            .groupBy(F.col("a.cluster").alias("ca"), F.col("b.cluster").alias("cb"))
            .agg(F.sum(F.col("a.w") * F.col("b.w")).alias("dot")).collect())
    gram = {(r["ca"], r["cb"]): r["dot"] for r in dots}
    ids = sorted(result.sizes)
    pair = []
    for a in range(len(ids)):
        for b in range(a + 1, len(ids)):
            dot = gram.get((ids[a], ids[b]), 0.0)
            na = np.sqrt(gram.get((ids[a], ids[a]), 0.0))
            nb = np.sqrt(gram.get((ids[b], ids[b]), 0.0))
            if measure == "cosine":
                pair.append(1.0 - dot / (na * nb) if na > 0 and nb > 0 else 1.0)
            else:
                pair.append(float(np.sqrt(max(na * na + nb * nb - 2 * dot, 0.0))))
    inter = _spread(np.array(pair)) if len(ids) > 2 else None
    spread = result.assignments.groupBy("cluster").agg(
        F.avg("distance").alias("m"), F.min("distance").alias("lo"), F.max("distance").alias("hi"))
    vals = [(r["m"] - r["lo"]) / (r["hi"] - r["lo"]) for r in spread.collect() if r["hi"] > r["lo"]]
    intra = float(np.mean(vals)) if vals else None
    return inter, intra


def canopy_local(t2: float):
    """Greedy canopy pass over one group of unit-length sparse vectors (cosine).

    Points are visited in seeded-hash order; each unvisited point becomes a
    centre and removes every point within ``t2`` of it from the candidates.
    Returns the centres' vectors.
    """

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        docs, rank = {}, {}
        for key, term, w, h in zip(pdf["key"], pdf["term"], pdf["w"], pdf["h"]):
            docs.setdefault(key, {})[term] = w
            rank[key] = h
        order = sorted(docs, key=lambda k: (rank[k], k))
        centres: list[tuple[str, dict]] = []
        remaining = list(order)
        while remaining:
            c = remaining.pop(0)
            cv = docs[c]
            centres.append((c, cv))
            keep = []
            for other in remaining:
                ov = docs[other]
                d = 1.0 - sum(w * ov.get(t, 0.0) for t, w in cv.items())
                if d >= t2:
                    keep.append(other)
            remaining = keep
        out = [(c, t, w) for c, v in centres for t, w in v.items()]
        return pd.DataFrame(out, columns=["key", "term", "w"])

    return run


def canopy_centres(points: DataFrame, t2: float, group: int = 500) -> DataFrame:
    """Centres of one greedy canopy pass over unit-length sparse vectors (cosine): ``(key, term, w)``.

    ``points`` is ``(key, term, w, h)``, visited in order of ``h``. Each round takes the first ``group`` open
    points, finds the centres among them in one task, and closes all points within ``t2`` of these.
    That gives the centres of a pass over all points at once, whatever the size of the group.
    """
    points = cut_lineage(points)
    left = cut_lineage(points.select("key", "h").distinct())
    centres = points.select("key", "term", "w").limit(0)
    while not left.isEmpty():
        first = cut_lineage(left.orderBy("h", "key").limit(group))
        new = cut_lineage(points.join(first.select("key"), "key").withColumn("_g", F.lit(0)).groupBy("_g").applyInPandas(
            canopy_local(t2), "key string, term string, w double"))
        centres = centres.unionByName(new)
        near = canopy_products(points.join(left.select("key"), "key", "left_semi"), new).groupBy("key").agg(F.max("dot").alias("dot"))
        left = cut_lineage(left.join(first.select("key"), "key", "left_anti").join(near, "key", "left")
                           .where(F.lit(1.0) - F.coalesce("dot", F.lit(0.0)) >= t2).select("key", "h"))
    return centres


def canopy_products(points: DataFrame, centres: DataFrame) -> DataFrame:
    """Scalar product of every point and centre that share a term: ``(key, centre, dot)``."""
    others = centres.select(F.col("key").alias("centre"), "term", F.col("w").alias("_cw"))
    return points.join(others, "term").groupBy("key", "centre").agg(F.sum(F.col("w") * F.col("_cw")).alias("dot"))


def _nearest_centres(vectors: DataFrame, norms: DataFrame, centres: DataFrame, lengths: dict[tuple[int, int], float], key: str,
                     measures: dict[int, str]) -> DataFrame:
    """``(key, b0, b1, ...)``: the nearest centre in each configuration, as ``(distance, cluster)``.

    ``centres`` has one row for each term and one column for each centre, named by :func:`_column`.
    """
    dots = vectors.join(centres, "term").groupBy(key).agg(*[F.sum(F.col("w") * F.col(_column(c))).alias(_column(c)) for c in lengths])
    near: dict[int, list] = {i: [] for i in measures}
    for (config, cluster), length in lengths.items():
        dot, norm = F.coalesce(F.col(_column((config, cluster))), F.lit(0.0)), F.col("_norm")
        if measures[config] == "cosine":
            distance = F.lit(1.0) - F.coalesce(F.try_divide(dot, norm * F.lit(length)), F.lit(0.0))
        else:
            distance = F.sqrt(F.greatest(norm * norm + F.lit(length * length) - F.lit(2.0) * dot, F.lit(0.0)))
        near[config].append(F.struct(distance.alias("distance"), F.lit(cluster).alias("cluster")))
    return cut_lineage(norms.join(dots, key, "left").select(
        key, *[F.array_min(F.array(*cells)).alias(f"b{i}") for i, cells in near.items()]))


def _column(centre: tuple[int, int]) -> str:
    return f"c{centre[0]}_{centre[1]}"


def _products(table: DataFrame, products: dict) -> dict:
    """The sums of some columns, by name; the table may be empty."""
    row = table.agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(f"s{i}") for i, c in enumerate(products.values())]).first()
    return dict(zip(products, row))


def _documents_as_centres(vectors: DataFrame, key: str, chosen: dict[tuple[int, int], str]) -> tuple[DataFrame, dict]:
    """Some documents' vectors as centres, and the lengths of these."""
    centres = cut_lineage(vectors.filter(F.col(key).isin(list(set(chosen.values())))).groupBy("term").agg(
        *[F.sum(F.when(F.col(key) == F.lit(name), F.col("w")).otherwise(0.0)).alias(_column(c)) for c, name in chosen.items()]))
    squares = _products(centres, {c: F.col(_column(c)) ** 2 for c in chosen})
    return centres, {c: float(np.sqrt(v)) for c, v in squares.items()}


def _farthest_documents(vectors: DataFrame, norms: DataFrame, key: str, wanted: dict[str, int], seed: int) -> dict[str, list]:
    """For each measure, documents that lie far apart: each next one is the farthest from those before it."""
    keys = norms.select(key, sampling.seeded_hash(key, seed).alias("_h")).cache()
    first = keys.orderBy("_h").first()[key]
    chosen = {m: [first] for m in wanted}
    growing = {m for m in wanted if wanted[m] > 1}
    while growing:
        measures = dict(enumerate(sorted(growing)))
        centres, lengths = _documents_as_centres(vectors, key, {(i, c): name for i, m in measures.items() for c, name in enumerate(chosen[m])})
        near = _nearest_centres(vectors, norms, centres, lengths, key, measures).join(keys, key)
        picks = near.agg(*[F.min_by(key, F.struct((-F.col(f"b{i}.distance")).alias("d"), "_h")) for i in measures]).first()
        for m, pick in zip(measures.values(), picks):
            if pick in chosen[m]:
                growing.discard(m)
                continue
            chosen[m].append(pick)
            if len(chosen[m]) == wanted[m]:
                growing.discard(m)
    return chosen


def kmeans_sweep(vectors: DataFrame, key: str, configs: list[tuple[int, str]], max_rounds: int = 20,
                 tol: float = 0.1, seed: int = 42) -> list[tuple[int, str, int, float | None, float | None]]:
    """k-means for many ``(k, measure)`` configurations at once, reporting for each
    ``(k, measure, clusters, inter_density, intra_density)``.

    The centres of all configurations are columns of one table with a row for each term. So a round reads
    every weight once for all of them, and no weight is copied for each centre.
    """
    norms = _norms(vectors, key).cache()
    # a weight of 0 adds to no product and no mean
    vectors = vectors.select(key, "term", "w").filter("w <> 0").repartition("term").cache()
    n_docs = norms.count()
    measures = {i: m for i, (_, m) in enumerate(configs)}
    ks = {i: min(k, n_docs) for i, (k, _) in enumerate(configs)}
    far = _farthest_documents(vectors, norms, key, {m: max(ks[i] for i in ks if measures[i] == m) for m in measures.values()}, seed)
    chosen = {(i, c): name for i in ks for c, name in enumerate(far[measures[i]][:ks[i]])}
    centres, lengths = _documents_as_centres(vectors, key, chosen)
    for _ in range(max_rounds):
        near = _nearest_centres(vectors, norms, centres, lengths, key, measures)
        sizes = _products(near, {(i, c): (F.col(f"b{i}.cluster") == c).cast("double") for i, c in chosen})
        own = near.select(key, F.array(*[F.col(f"b{i}.cluster") for i in measures]).alias("own"))
        # dealt by term before the sums, so that they leave one wide row for each term, not one for each part of the table
        new = cut_lineage(vectors.join(own, key).select("term", "w", "own").repartition("term").groupBy("term").agg(
            *[(F.sum(F.when(F.get("own", F.lit(i)) == c, F.col("w")).otherwise(0.0)) / F.lit(max(sizes[i, c], 1.0))).alias(_column((i, c)))
              for i, c in chosen]))
        old_new = {c: (F.coalesce(F.col(f"o.{_column(c)}"), F.lit(0.0)), F.coalesce(F.col(f"n.{_column(c)}"), F.lit(0.0))) for c in chosen}
        sums = _products(centres.alias("o").join(new.alias("n"), "term", "full"),
                         {(c, "length"): n * n for c, (_, n) in old_new.items()}
                         | {(c, "moved"): o * n if measures[c[0]] == "cosine" else (o - n) ** 2 for c, (o, n) in old_new.items()})
        moved = 0.0
        for c in lengths:
            length, change = float(np.sqrt(sums[c, "length"])), sums[c, "moved"]
            if measures[c[0]] == "cosine":
                change = 1.0 - (change / (lengths[c] * length) if lengths[c] > 0 and length > 0 else 0.0)
            else:
                change = float(np.sqrt(change))
            moved = max(moved, change)
        centres, lengths = new, {c: float(np.sqrt(sums[c, "length"])) for c in chosen if sizes[c] > 0}
        if moved <= tol:
            break
    near = _nearest_centres(vectors, norms, centres, lengths, key, measures)
    cells = F.array(*[F.struct(F.lit(i).alias("cfg"), F.col(f"b{i}.cluster").alias("cluster"), F.col(f"b{i}.distance").alias("distance"))
                      for i in measures])
    spread = near.select(F.inline(cells)).groupBy("cfg", "cluster").agg(
        F.avg("distance").alias("m"), F.min("distance").alias("lo"), F.max("distance").alias("hi")).collect()
    dots = _products(centres, {(a, b): F.col(_column(a)) * F.col(_column(b)) for a in lengths for b in lengths if a[0] == b[0] and a < b}
                     | {None: F.lit(0.0)})
    out = []
    for i, (k, measure) in enumerate(configs):
        pair = []
        for (a, b), dot in ((p, dot) for p, dot in dots.items() if p and p[0][0] == i):
            na, nb = lengths[a], lengths[b]
            if measure == "cosine":
                pair.append(1.0 - dot / (na * nb) if na > 0 and nb > 0 else 1.0)
            else:
                pair.append(float(np.sqrt(max(na * na + nb * nb - 2 * dot, 0.0))))
        inter = _spread(np.array(pair)) if sum(c[0] == i for c in lengths) > 2 else None
        mine = [r for r in spread if r["cfg"] == i]
        vals = [(r["m"] - r["lo"]) / (r["hi"] - r["lo"]) for r in mine if r["hi"] > r["lo"]]
        out.append((int(k), measure, len(mine), inter, float(np.mean(vals)) if vals else None))
    return out
