"""Erasure of accounts from the stored tables, with what their devices recorded without a name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from riskflow.sources.tables import stored


def _name(user: str = "user_id") -> Column:
    """The account a row names, in one spelling; empty when it names nobody."""
    return F.lower(F.trim(F.coalesce(F.col(user), F.lit(""))))


def remaining_rows(tables: dict[str, DataFrame], accounts: Sequence[str],
                   before: dict[str, Observation]) -> dict[str, DataFrame]:
    """Each table without the rows of ``accounts``; other rows are unchanged.

    ``tables`` are location_raw, location_score_log, location_labels and
    wifi_raw.  Names count without case and outer spaces.  A device belongs to
    the accounts if its named location records name them and nobody else; its
    unnamed records go too, as do scores and labels of removed events.

    Both lists of keys are found once and stored: they hold only what belongs to
    ``accounts``, so Spark can usually broadcast them and the tables stay in place.
    ``before`` gets the ``rows`` of each table when its remaining rows are written.
    """
    wanted = [a.strip(" ").lower() for a in accounts if a.strip(" ")]
    own, nobody = _name().isin(wanted), _name() == ""
    events = tables["location_raw"]
    devices = stored(events.where("device_id <> ''").groupBy("device_id").agg(
        F.max(own).alias("own"), F.max(~own & ~nobody).alias("other")).where("own and not other").select("device_id"), "own-devices")

    def without(rows: DataFrame, keys: DataFrame, key: str, unnamed_only: bool) -> DataFrame:
        marked = rows.join(keys.withColumns({"_hit": F.lit(True)}), key, "left")
        hit = F.coalesce(F.col("_hit"), F.lit(False))
        gone = own | (nobody & hit) if unnamed_only else hit
        return marked.withColumn("_gone", gone).select(*rows.columns, "_gone")

    marked = without(events, devices, "device_id", True)
    erased = stored(marked.where("_gone").select("event_id").distinct(), "erased-events")
    out = {"location_raw": marked}
    for name in ("location_score_log", "location_labels"):
        out[name] = without(tables[name], erased, "event_id", True)
    out["wifi_raw"] = without(tables["wifi_raw"], devices, "device_id", False)
    return {name: rows.observe(before[name], F.count(F.lit(1)).alias("rows")).where("not _gone").drop("_gone")
            for name, rows in out.items()}
