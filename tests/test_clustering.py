"""k-means on the unit sphere reaches a fixed point: centres are member means, events sit at the nearest centre."""

import math
import random

import numpy as np

from riskflow.operators.clustering import cluster_positions


def test_cluster_laws(spark):
    rng = random.Random(4)
    # Invented positions around three places, one of them across the date line.
    centres = [(40.0, -74.0), (-17.0, 179.9), (51.5, 0.0)]
    rows = []
    for i in range(300):
        lat, lon = centres[i % 3]
        lon = ((lon + rng.gauss(0, 0.5) + 180) % 360) - 180
        rows.append((i, f"u{i % 5}", lat + rng.gauss(0, 0.5), lon))
    events = spark.createDataFrame(rows, "event_id long, user_id string, latitude double, longitude double")
    out = cluster_positions(events, k=4).toPandas().sort_values("event_id")
    lat = np.radians([r[2] for r in rows])
    lon = np.radians([r[3] for r in rows])
    x = np.c_[np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    cen = out.groupby("cluster")[["cx", "cy", "cz"]].first()
    for c in cen.index:
        assert np.abs(x[out.cluster.values == c].mean(axis=0) - cen.loc[c].values).max() < 1e-6
    own = ((x - out[["cx", "cy", "cz"]].values) ** 2).sum(1)
    best = ((x[:, None, :] - cen.values[None]) ** 2).sum(2).min(1)
    assert (own <= best + 1e-9).all()
    assert out.cluster.between(0, 3).all() and out.cluster.nunique() <= 4
    # The date-line place is one cluster, not split at ±180.
    dateline = out[out.event_id % 3 == 1].cluster
    assert dateline.nunique() == 1 and not math.isnan(cen.loc[dateline.iloc[0]].cx)
