"""Physical plans: no Python in the feature path, no single-partition
exchange, filters and column pruning reach the parquet scan."""

from __future__ import annotations

from wxframe.plans import features as feat
from wxframe.sources.tables import read_table, scan_readings


def plan_text(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_feature_path_stays_in_the_jvm(spark, small_dir):
    r = scan_readings(spark, small_dir)
    codes = read_table(spark, small_dir, "condition_codes")
    plan = plan_text(feat.derived_features(r, codes))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "SinglePartition" not in plan
    assert "hashpartitioning(station_id" in plan and "_bucket" in plan


def test_only_needed_columns_are_read(spark, small_dir):
    plan = plan_text(feat.period_stats_job(spark, small_dir))
    schema = [line for line in plan.splitlines() if line.startswith("ReadSchema:")][0]
    assert "description" not in schema and "sunrise" not in schema
    assert "temperature" in schema and "relative_humidity" in schema
