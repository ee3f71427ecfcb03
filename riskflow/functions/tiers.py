"""Fixed rule scores, flags and tier labels.

A NULL input falls through to the last branch, so flags and tiers computed
here are never NULL (except where a rule says otherwise).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskflow.functions.calendar import flag

# Cut points of the WiFi signal bands, in dBm: quality 4 above -50, 3 above -60, 2 above -70.
SIGNAL_CUTS = (-50, -60, -70)
SIGNAL_LABELS = ("excellent", "good", "fair", "poor")

# Model-score tiers of WiFi risk: critical above 0.8, high above 0.6, medium above 0.4.
RISK_TIER_CUTS = ((0.8, "critical"), (0.6, "high"), (0.4, "medium"))


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def signal_quality(signal) -> Column:
    s = _c(signal)
    return (F.when(s > SIGNAL_CUTS[0], 4).when(s > SIGNAL_CUTS[1], 3)
            .when(s > SIGNAL_CUTS[2], 2).otherwise(1)).cast("int")


def signal_label(signal) -> Column:
    s = _c(signal)
    return (F.when(s > SIGNAL_CUTS[0], SIGNAL_LABELS[0]).when(s > SIGNAL_CUTS[1], SIGNAL_LABELS[1])
            .when(s > SIGNAL_CUTS[2], SIGNAL_LABELS[2]).otherwise(SIGNAL_LABELS[3]))


def is_weak_signal(signal) -> Column:
    return flag(_c(signal) < SIGNAL_CUTS[2])


def security_flags(security) -> dict[str, Column]:
    """Exact, case-sensitive security flags; NULL gives 0."""
    s = _c(security)
    return {
        "is_open_network": flag(s == "OPEN"),
        "is_wep": flag(s == "WEP"),
        "is_wpa": flag(s.contains("WPA")),
    }


def is_5ghz(frequency) -> Column:
    return flag(_c(frequency) > 5000)


def rule_risk_score(security, signal) -> Column:
    """0.5 for an open network, + 0.3 for WEP, + 0.2 for signal <= -60 dBm, capped at 1."""
    s = _c(security)
    raw = (F.when(s == "OPEN", 0.5).otherwise(0.0) + F.when(s == "WEP", 0.3).otherwise(0.0)
           + F.when(_c(signal) <= -60, 0.2).otherwise(0.0))
    return F.when(raw > 1.0, F.lit(1.0)).otherwise(raw)


def high_risk_flag(score, threshold: float = 0.5) -> Column:
    """Boolean: score strictly above the threshold (NULL score gives false)."""
    return F.coalesce(_c(score) > threshold, F.lit(False))


def risk_level(score) -> Column:
    s = _c(score)
    expr = None
    for cut, label in RISK_TIER_CUTS:
        expr = F.when(s > cut, label) if expr is None else expr.when(s > cut, label)
    return expr.otherwise("low")


def anomaly_score_bin(anomaly_score, literal: bool = False) -> Column:
    """Tier of an anomaly score from right-closed bins over s = -anomaly_score.

    Default: low when s <= 0.3, medium when s <= 0.5, else high.  ``literal``
    uses the bins (-inf, -0.5], (-0.5, -0.3], (-0.3, 0] over s, labelled low,
    medium and high, and gives NULL outside them.
    """
    s = -_c(anomaly_score)
    if literal:
        return (F.when(s <= -0.5, "low").when((s > -0.5) & (s <= -0.3), "medium")
                .when((s > -0.3) & (s <= 0.0), "high"))
    return F.when(s <= 0.3, "low").when(s <= 0.5, "medium").when(s > 0.5, "high")
