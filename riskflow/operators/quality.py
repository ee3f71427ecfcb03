"""Typing, validation and deduplication of landed records (bronze -> silver).

A quality rule is a name, an action ('drop' or 'warn') and a boolean column.
A NULL rule result counts as a failure.  Cleaning validates first and then
deduplicates, so a bad copy of an event can never displace a good one: among
the valid copies of a key the earliest arrival wins, ties broken by the
smaller landing file name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskflow.functions.parsing import parse_double, parse_event_time, parse_int


@dataclass(frozen=True)
class Rule:
    name: str
    action: str  # 'drop' or 'warn'
    predicate: Column

    def passes(self) -> Column:
        return F.coalesce(self.predicate, F.lit(False))


def location_rules() -> list[Rule]:
    """Four drop rules of the location silver table and its one warning."""
    return [
        Rule("valid_timestamp", "drop", F.col("timestamp").isNotNull()),
        Rule("valid_user_id", "drop", F.col("user_id").isNotNull() & (F.col("user_id") != "")),
        Rule("valid_latitude", "drop", F.col("latitude").between(-90.0, 90.0)),
        Rule("valid_longitude", "drop", F.col("longitude").between(-180.0, 180.0)),
        Rule("reasonable_accuracy", "warn", F.col("accuracy_meters") < 1000.0),
    ]


def wifi_rules() -> list[Rule]:
    """Three drop rules of the WiFi silver table."""
    return [
        Rule("valid_timestamp", "drop", F.col("timestamp").isNotNull()),
        Rule("valid_ssid", "drop", F.col("ssid").isNotNull() & (F.col("ssid") != "")),
        Rule("valid_signal_strength", "drop", F.col("signal_strength").between(-100, 0)),
    ]


LOCATION_READINGS = ("latitude", "longitude", "accuracy_meters", "altitude_meters",
                     "speed_mps", "bearing_degrees")


#: Further columns of an input that typing carries through.
CARRIED = ("ingestion_timestamp", "raw")


def conform_location(raw: DataFrame) -> DataFrame:
    """Type raw location records; nothing is dropped or deduplicated.

    Extra lineage columns present on the input (such as
    ``ingestion_timestamp``) are carried through after the typed columns.
    """
    typed = [F.col("event_id"), F.col("user_id"), parse_event_time("timestamp").alias("timestamp")]
    typed += [parse_double(c).alias(c) for c in LOCATION_READINGS]
    typed += [F.col(c) for c in ("device_id", "app_version", "source_file", "arrival_ts")]
    extra = [F.col(c) for c in raw.columns if c in CARRIED]
    return raw.select(*typed, *extra)


def conform_wifi(raw: DataFrame, keep_lineage: bool = False) -> DataFrame:
    """Type raw WiFi records into the ten silver columns; nothing is dropped."""
    cols = [
        F.col("connection_id"),
        parse_event_time("timestamp").alias("timestamp"),
        F.col("ssid"), F.col("bssid"),
        parse_int("signal_strength").alias("signal_strength"),
        F.col("security_type"),
        parse_int("frequency").alias("frequency"),
        F.nanvl(parse_double("location_lat"), F.lit(None).cast("double")).alias("location_lat"),
        F.nanvl(parse_double("location_lon"), F.lit(None).cast("double")).alias("location_lon"),
        F.col("device_id"),
    ]
    if keep_lineage:
        cols += [F.col("source_file"), F.col("arrival_ts")]
        cols += [F.col(c) for c in raw.columns if c in CARRIED]
    return raw.select(*cols)


def drop_invalid(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Keep rows that pass every drop rule; warn rules keep their rows."""
    keep = F.lit(True)
    for rule in rules:
        if rule.action == "drop":
            keep = keep & rule.passes()
    return df.filter(keep)


def quality_report(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per rule: rule, action, passed, failed (passed + failed = rows)."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(r.passes()).alias(f"_p{i}") for i, r in enumerate(rules)]
    totals = df.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(r.name).alias("rule"), F.lit(r.action).alias("action"),
                 F.col(f"_p{i}").cast("bigint").alias("passed"),
                 (F.col("_rows") - F.col(f"_p{i}")).cast("bigint").alias("failed"))
        for i, r in enumerate(rules)])
    return totals.select(F.inline(entries))


RUN_TIME_COLUMNS = ("ingestion_timestamp", "processing_timestamp")


def tie_break_columns(df: DataFrame, keys, order) -> list[str]:
    """Remaining columns, in table order, that settle copies equal in ``order``."""
    skip = set(keys) | set(order) | set(RUN_TIME_COLUMNS)
    return [c for c in df.columns if c not in skip]


def first_arrival(df: DataFrame, keys: list[str],
                  order: tuple[str, ...] = ("arrival_ts", "source_file")) -> DataFrame:
    """One row per key: the copy that arrived first, ties by landing file.

    Copies that also tie on the landing file are settled by their other
    values (non-NULL first), so the survivor never depends on row order.
    Planned as ``row_number() = 1``, which Spark turns into a map-side group
    limit before the shuffle, so a key with very many copies is reduced in
    each input task and never reaches one reducer whole.
    """
    by = list(order) + tie_break_columns(df, keys, order)
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in by])
    return (df.withColumn("_copy_rank", F.row_number().over(w))
            .filter(F.col("_copy_rank") == 1).drop("_copy_rank"))


LOCATION_SILVER_COLUMNS = ("event_id", "user_id", "timestamp", "latitude", "longitude",
                           "accuracy_meters", "altitude_meters", "speed_mps", "bearing_degrees",
                           "device_id", "app_version", "source_file", "ingestion_timestamp",
                           "processing_timestamp")
POSITION_COLUMNS = LOCATION_SILVER_COLUMNS[:5]
WIFI_SILVER_COLUMNS = ("connection_id", "timestamp", "ssid", "bssid", "signal_strength",
                       "security_type", "frequency", "location_lat", "location_lon", "device_id")


def location_valid(raw: DataFrame, typed: bool = False) -> DataFrame:
    """Typed location rows passing every drop rule, before deduplication.

    ``typed`` says the input already went through :func:`conform_location`.
    """
    typed = raw if typed else conform_location(raw)
    if "ingestion_timestamp" not in typed.columns:
        typed = typed.withColumn("ingestion_timestamp", F.current_timestamp())
    return drop_invalid(typed, location_rules())


def location_silver(raw: DataFrame, typed: bool = False) -> DataFrame:
    """Clean location events: typed, validated, one row per (event_id, user_id)."""
    deduped = first_arrival(location_valid(raw, typed), ["event_id", "user_id"])
    return (deduped.withColumn("processing_timestamp", F.current_timestamp())
            .select(*LOCATION_SILVER_COLUMNS))


def event_positions(raw: DataFrame) -> DataFrame:
    """Who was where and when: five columns of :func:`location_silver`, without moving the others.

    The columns left out come last among those that settle equal copies, so the
    same positions survive.
    """
    valid = location_valid(raw).select(*POSITION_COLUMNS, "source_file", "arrival_ts")
    return first_arrival(valid, ["event_id", "user_id"]).select(*POSITION_COLUMNS)


def wifi_valid(raw: DataFrame, typed: bool = False) -> DataFrame:
    """Typed WiFi rows passing every drop rule, before deduplication."""
    rows = raw if typed else conform_wifi(raw, keep_lineage=True)
    return drop_invalid(rows, wifi_rules())


def wifi_silver(raw: DataFrame, typed: bool = False) -> DataFrame:
    """Clean WiFi connections: typed, validated, one row per connection_id."""
    return first_arrival(wifi_valid(raw, typed), ["connection_id"]).select(*WIFI_SILVER_COLUMNS)


NUMERIC_TYPES = ("double", "float", "integer", "long", "short", "byte", "decimal")


def fill_numeric(df: DataFrame, value: float = 0, keep: tuple[str, ...] = ()) -> DataFrame:
    """Replace NULL in every numeric column (except ``keep``) with ``value``; NaN stays.

    Applied last, after flags are computed, as the feature tables require.
    """
    numeric = {f.name for f in df.schema.fields
               if f.dataType.typeName() in NUMERIC_TYPES and f.name not in keep}
    return df.select(*[F.coalesce(F.col(c), F.lit(value).cast(df.schema[c].dataType)).alias(c)
                       if c in numeric else F.col(c) for c in df.columns])


def select_features(df: DataFrame, include=None, exclude=()) -> list[str]:
    """Model input columns: ``include`` in its order, else every numeric column not in ``exclude``."""
    if include is not None:
        return list(include)
    return [f.name for f in df.schema.fields
            if f.dataType.typeName() in NUMERIC_TYPES and f.name not in set(exclude)]


def rejected(typed: DataFrame, rules: list[Rule]) -> DataFrame:
    """Raw rows that fail a drop rule, unchanged, with the names of those rules in ``failed_rules``.

    ``typed`` are typed rows that carry their raw record in the struct ``raw``.
    """
    failed = F.array_compact(F.array(*[F.when(~r.passes(), F.lit(r.name.removeprefix("valid_")))
                                       for r in rules if r.action == "drop"]))
    return typed.select("raw", failed.alias("failed_rules")).where(F.size("failed_rules") > 0) \
        .select("raw.*", "failed_rules")
