"""Meter, building and load jobs against DuckDB statements of the same results."""

import pytest

from plinth.plans import meter as m
from tests.oracle import assert_matches_sql

CASES = [
    (m.building_segments, m.BUILDING_SEGMENTS_SQL),
    (m.building_type_groups, m.BUILDING_TYPE_GROUPS_SQL),
    (m.load_baseline_forecast, m.LOAD_BASELINE_FORECAST_SQL),
    (m.meter_hierarchical_stats, m.METER_HIERARCHICAL_STATS_SQL),
    (m.meter_calendar_features, m.METER_CALENDAR_FEATURES_SQL),
    (m.meter_weather_indices, m.METER_WEATHER_INDICES_SQL),
    (m.meter_solar_geometry, m.METER_SOLAR_GEOMETRY_SQL),
    (m.meter_daily_totals, m.METER_DAILY_TOTALS_SQL),
    (m.meter_solar_hourly_share, m.METER_SOLAR_HOURLY_SHARE_SQL),
    (m.meter_pv_features, m.METER_PV_FEATURES_SQL),
    (m.meter_interpolate_gaps, m.METER_INTERPOLATE_GAPS_SQL),
    (m.meter_fill_directional, m.METER_FILL_DIRECTIONAL_SQL),
    (m.meter_upsample, m.METER_UPSAMPLE_SQL),
    (m.meter_shift_and_trim, m.METER_SHIFT_AND_TRIM_SQL),
    (m.meter_exclude_windows, m.METER_EXCLUDE_WINDOWS_SQL),
    (m.meter_holiday_flags, m.METER_HOLIDAY_FLAGS_SQL),
    (m.meter_sentinel_to_null, m.METER_SENTINEL_TO_NULL_SQL),
    (m.meter_compare_distributions, m.METER_COMPARE_DISTRIBUTIONS_SQL),
    (m.meter_profile_columns, m.METER_PROFILE_COLUMNS_SQL),
    (m.meter_auto_log_columns, m.METER_AUTO_LOG_COLUMNS_SQL),
    (m.meter_time_series_folds, m.METER_TIME_SERIES_FOLDS_SQL),
    (m.load_target_transform, m.LOAD_TARGET_TRANSFORM_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, query, sql, scale):
    data_dir = f"{data_root}/{scale}"
    assert_matches_sql(query(spark, data_dir), sql, data_dir)
