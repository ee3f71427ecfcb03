"""Erasure finds the keys of erased accounts once, and leaves the tables where they are."""

from pyspark.sql import Observation

from riskflow.operators.erasure import remaining_rows


def test_each_table_is_read_in_place_and_counted(spark, tmp_path):
    # Records made up for the test: "own" belongs to the erased account, "shared" also to another one.
    rows = {
        "location_raw": ("event_id long, user_id string, device_id string", [
            (1, " Ann ", "own"), (1, " Ann ", "own"), (2, None, "own"), (3, "", "shared"), (4, "ann", "shared"), (5, "bob", "shared"),
            (6, None, None), (7, "  ", ""), (8, "ann", None)]),
        "location_score_log": ("event_id long, user_id string", [(2, None), (2, ""), (2, "bob"), (3, None), (None, None), (9, "ANN")]),
        "location_labels": ("event_id long, user_id string", [(1, None), (6, None), (8, "bob")]),
        "wifi_raw": ("connection_id long, device_id string", [(1, "own"), (1, "own"), (2, "shared"), (3, None), (4, "")]),
    }
    tables = {}
    for name, (schema, values) in rows.items():
        spark.createDataFrame(values, schema).write.parquet(f"{tmp_path}/{name}")
        tables[name] = spark.read.parquet(f"{tmp_path}/{name}")
    before = {name: Observation(name) for name in tables}
    left = remaining_rows(tables, ["Ann", " "], before)
    kept = {}
    for name, table in left.items():
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning" not in plan and plan.count(f"{tmp_path}/") == 1
        kept[name] = sorted(str(r[0]) for r in table.collect())
    assert kept == {"location_raw": ["3", "5", "6", "7"], "location_score_log": ["2", "3", "None"],
                    "location_labels": ["6", "8"], "wifi_raw": ["2", "3", "4"]}
    assert {name: before[name].get["rows"] for name in before} == {name: len(values) for name, (_, values) in rows.items()}


def test_nothing_to_erase(spark):
    named = spark.createDataFrame([], "event_id long, user_id string, device_id string")
    wifi = spark.createDataFrame([(1, "x")], "connection_id long, device_id string")
    tables = {"location_raw": named, "location_score_log": named, "location_labels": named, "wifi_raw": wifi}
    before = {name: Observation(name) for name in tables}
    left = remaining_rows(tables, [], before)
    assert {name: rows.count() for name, rows in left.items()} == {
        "location_raw": 0, "location_score_log": 0, "location_labels": 0, "wifi_raw": 1}
