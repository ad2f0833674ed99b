"""Clusters of embeddings around centroids, in built-in Spark functions and whole numbers.

Centroids are few, so they travel as literal arrays.  Each row computes its squared distance to all of them and keeps
the least; sums per cluster and component then give the next centroids.  Whole numbers make every round exact: the
same table gives the same clusters however it is partitioned.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shared import shared_table
from .vectors import integer_vectors

RESULT = "cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def nearest(vector: Column, centroids: list[list[int]]) -> Column:
    """Struct (distance, cluster) of the closest centroid; of equally close ones, the first."""
    known = F.expr("array({})".format(", ".join(        # one text, as building it number by number takes seconds
        f"named_struct('cluster', {k}, 'at', array({', '.join(f'{x}L' for x in c)}))" for k, c in enumerate(centroids))))
    squares = lambda at: F.zip_with(vector, at, lambda x, y: (x - y) * (x - y))
    return F.array_min(F.transform(known, lambda c: F.struct(
        F.aggregate(squares(c["at"]), F.lit(0).cast("bigint"), lambda total, x: total + x).alias("distance"), c["cluster"].alias("cluster"))))


def moved(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid at the floored mean of its vectors; a centroid without vectors stays."""
    width = len(centroids[0])
    part = vectors.select(nearest(F.col("vector"), centroids)["cluster"].alias("cluster"), *[F.col("vector")[k].alias(f"x{k}") for k in range(width)])
    sums = part.groupBy("cluster").agg(F.count("*").alias("n"), *[F.sum(f"x{k}").alias(f"x{k}") for k in range(width)])
    new = list(centroids)
    for row in sums.collect():          # a row per centroid
        new[row["cluster"]] = [row[f"x{k}"] // row["n"] for k in range(width)]
    return new


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, width: int = 64, scale: int = 256, seed: int = 2) -> DataFrame:
    """vec_id, cluster, distance, cluster_inertia, inertia and centroid_sha256 of every whole vector of ``width`` components.

    ``vectors`` has vec_id and embedding; components become floor(``scale`` * component).  The first centroids are the
    vectors whose vec_id hashes lowest with ``seed``.  Distances are squared; inertia is their sum, per cluster and
    over all.  The digest is that of the final centroid's numbers, joined by commas.

    Vectors that are null, of another length, or have null or non-finite components are left out.  Fewer vectors than
    ``clusters`` give fewer clusters, an empty table an empty result.  Rows that repeat a vec_id count each.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", "embedding").where(F.size("embedding") == width)
    rows = shared_table(integer_vectors(rows, scale).select("vec_id", "vector"), "vectors")
    lot = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = rows.select(lot.alias("lot"), "vector").orderBy("lot", "vector").limit(clusters).collect()
    centroids = [list(r["vector"]) for r in first]
    if not centroids:
        return spark.createDataFrame([], "vec_id long, " + RESULT)
    for _ in range(rounds):
        centroids = moved(rows, centroids)
    placed = shared_table(rows.select("vec_id", nearest(F.col("vector"), centroids).alias("to")).select("vec_id", "to.cluster", "to.distance"), "placed")
    inertia = dict(placed.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [(k, n, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest()) for k, n in inertia.items()]
    known = spark.createDataFrame(digests, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(known), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
