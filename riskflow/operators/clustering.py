"""k-means clusters of event positions on the unit sphere.

Positions become unit vectors (x, y, z) so that clusters do not break at the
date line or distort near the poles.  MLlib's k-means (k-means|| start, seed
42) gives the first centres; Lloyd steps then run as Spark jobs until the
assignment no longer changes, so every centre is the mean of its members and
every event sits at its nearest centre.  Only k centres (3k numbers) reach the
driver per step.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskflow.functions.geo import unit_vector


def _nearest(centres: list[tuple[float, float, float]]) -> Column:
    """Index of the nearest centre (smaller index on a tie), as a native expression."""
    cands = [F.struct((F.pow(F.col("x") - cx, 2) + F.pow(F.col("y") - cy, 2) + F.pow(F.col("z") - cz, 2)).alias("d"),
                      F.lit(j).alias("j")) for j, (cx, cy, cz) in enumerate(centres)]
    return F.array_min(F.array(*cands))["j"]


def cluster_positions(events: DataFrame, k: int = 8, seed: int = 42,
                      keys=("event_id", "user_id")) -> DataFrame:
    """One row per event: cluster in [0, k) and its centre (cx, cy, cz)."""
    x, y, z = unit_vector("latitude", "longitude")
    pts = events.select(*keys, x.alias("x"), y.alias("y"), z.alias("z"))
    vecs = VectorAssembler(inputCols=["x", "y", "z"], outputCol="_v").transform(pts)
    model = KMeans(k=k, seed=seed, featuresCol="_v", maxIter=50, tol=1e-9).fit(vecs)
    centres = [tuple(float(v) for v in c) for c in model.clusterCenters()]
    while True:
        assigned = pts.withColumn("cluster", _nearest(centres))
        means = {r.cluster: (r.cx, r.cy, r.cz) for r in
                 assigned.groupBy("cluster").agg(F.avg("x").alias("cx"), F.avg("y").alias("cy"),
                                                 F.avg("z").alias("cz")).collect()}
        # Empty clusters keep their centre; they own no events.
        updated = [means.get(j, centres[j]) for j in range(len(centres))]
        moved = max(max(abs(a - b) for a, b in zip(c0, c1)) for c0, c1 in zip(centres, updated))
        centres = updated
        if moved < 1e-9:
            break
    assigned = pts.withColumn("cluster", _nearest(centres).cast("int"))
    cx = F.element_at(F.array(*[F.lit(c[0]) for c in centres]), F.col("cluster") + 1)
    cy = F.element_at(F.array(*[F.lit(c[1]) for c in centres]), F.col("cluster") + 1)
    cz = F.element_at(F.array(*[F.lit(c[2]) for c in centres]), F.col("cluster") + 1)
    return assigned.select(*keys, "cluster", cx.alias("cx"), cy.alias("cy"), cz.alias("cz"))


def cluster_summary(clusters: DataFrame) -> DataFrame:
    """Per cluster with events: events, distinct users, its centre and the centre's direction in degrees."""
    flat = F.sqrt(F.pow("cx", F.lit(2)) + F.pow("cy", F.lit(2)))
    return clusters.groupBy("cluster", "cx", "cy", "cz").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")).select(
        "cluster", "events", "users", "cx", "cy", "cz", F.degrees(F.atan2("cz", flat)).alias("center_latitude"),
        F.degrees(F.atan2("cy", "cx")).alias("center_longitude"))
