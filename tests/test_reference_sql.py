"""Every job with reference SQL returns exactly what the SQL returns,
on the small sample and on the sample with odd rows."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from wxframe.plans import features as feat

CASES = {
    "hour_period": (feat.hour_period_job, feat.HOUR_PERIOD_SQL),
    "precipitation_situation": (feat.precipitation_situation_job,
                                feat.PRECIPITATION_SITUATION_SQL),
    "max_min_temp_diff": (feat.max_min_temp_diff_job, feat.MAX_MIN_TEMP_DIFF_SQL),
    "temp_apparent_diff": (feat.temp_apparent_diff_job, feat.TEMP_APPARENT_DIFF_SQL),
    "daily_avg_temp": (feat.daily_avg_temp_job, feat.DAILY_AVG_TEMP_SQL),
    "daylight_duration": (feat.daylight_duration_job, feat.DAYLIGHT_DURATION_SQL),
    "wind_components": (feat.wind_components_job, feat.WIND_COMPONENTS_SQL),
    "calendar_parts": (feat.calendar_parts_job, feat.CALENDAR_PARTS_SQL),
    "cyclical_time": (feat.cyclical_time_job, feat.CYCLICAL_TIME_SQL),
    "describe_weather_code": (feat.describe_weather_code_job, feat.DESCRIBE_WEATHER_CODE_SQL),
    "lag_features": (feat.lag_features_job, feat.LAG_FEATURES_SQL),
    "rolling_mean_strict": (feat.rolling_mean_strict_job, feat.ROLLING_MEAN_STRICT_SQL),
    "rolling_mean_partial": (feat.rolling_mean_partial_job, feat.ROLLING_MEAN_PARTIAL_SQL),
    "pct_change": (feat.pct_change_job, feat.PCT_CHANGE_SQL),
    "backward_fill": (feat.backward_fill_job, feat.BACKWARD_FILL_SQL),
    "fill_missing_features": (feat.fill_missing_features_job, feat.FILL_MISSING_FEATURES_SQL),
    "mean_impute": (feat.mean_impute_job, feat.MEAN_IMPUTE_SQL),
    "period_stats": (feat.period_stats_job, feat.PERIOD_STATS_SQL),
    "attach_period_stat": (feat.attach_period_stat_job, feat.ATTACH_PERIOD_STAT_SQL),
    "period_summary": (feat.period_summary_job, feat.PERIOD_SUMMARY_SQL),
    "enrich_all": (feat.enrich_all_job, feat.ENRICH_ALL_SQL),
    "enrich_unprocessed": (feat.enrich_unprocessed_job, feat.ENRICH_UNPROCESSED_SQL),
    "repair_latest": (feat.repair_latest_job, feat.REPAIR_LATEST_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small(spark, small_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_rows(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd_dir), odd_dir, sql)
