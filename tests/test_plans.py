"""Physical plan shapes that the jobs rely on at scale."""

from riskflow.operators import movement, quality
from riskflow.plans.common import clean_locations
from riskflow.sources.raw import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_limits_groups_before_the_shuffle(spark, sf_small):
    plan = plan_of(quality.location_silver(read_table(spark, sf_small, "location_raw")))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert plan.index("Partial") > plan.index("Exchange hashpartitioning(event_id")


def test_filters_reach_the_scan(spark, sf_small):
    log = read_table(spark, sf_small, "location_score_log")
    plan = plan_of(log.filter("is_suspicious = 1 AND anomaly_score < -0.9").select("event_id"))
    assert "PushedFilters: [IsNotNull(is_suspicious), IsNotNull(anomaly_score), EqualTo(is_suspicious,1)" in plan
    assert "ReadSchema: struct<event_id:bigint,anomaly_score:double,is_suspicious:bigint>" in plan


def test_feature_plans_stay_in_the_jvm(spark, sf_small):
    silver = clean_locations(spark, sf_small)
    for df in (movement.movement_features(silver), movement.location_gold(silver),
               movement.typical_position_by_time(silver)):
        plan = plan_of(df)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
