"""Approximate jobs stay within their stated bounds of the exact ones."""

from pyspark.sql import functions as F

from riskflow.operators import scores, wifi
from riskflow.plans.common import clean_connections, score_log


def test_ssid_reputation_sketch_bounds(spark, sf_odd):
    silver = clean_connections(spark, sf_odd)
    exact = {r.ssid: r for r in wifi.ssid_reputation(silver).collect()}
    approx = {r.ssid: r for r in wifi.ssid_reputation(silver, approx=True).collect()}
    assert exact.keys() == approx.keys()
    for ssid, e in exact.items():
        a = approx[ssid]
        assert a.connections == e.connections
        for x, y in ((a.avg_risk, e.avg_risk), (a.risky_share, e.risky_share), (a.open_share, e.open_share)):
            assert abs(x - y) <= 1e-12
        if e.devices <= 100:
            assert a.devices == e.devices
        else:
            assert abs(a.devices - e.devices) <= 0.05 * e.devices


def test_approximate_cuts_are_scores_near_their_rank(spark, sf_odd):
    latest = scores.latest_scores(score_log(spark, sf_odd))
    s = sorted(-r[0] for r in latest.select("anomaly_score").collect())
    n = len(s)
    cuts = scores.percentile_tier_cuts(latest, exact=False)
    assert cuts[0] <= cuts[1] <= cuts[2]
    for q, c in zip((0.75, 0.90, 0.95), cuts):
        ranks = [i + 1 for i, v in enumerate(s) if v == c]
        assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1
    tiers = scores.percentile_tiers(latest, exact=False)
    assert tiers.filter(F.col("tier") == "critical").count() >= 1
