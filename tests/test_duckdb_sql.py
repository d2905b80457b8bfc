"""Every library job that states its result in DuckDB SQL returns the same rows as DuckDB over the same tables."""

import pytest

from gridlog.plans import etl, meter, traffic, weblog
from helpers import assert_same, data_dir, duck

ARCHIVE_SQL = """
SELECT min(source_file) AS source_file, host, logname, time, method, url, response, bytes
FROM access_log GROUP BY host, logname, time, method, url, response, bytes
"""

CASES = [
    (weblog.row_count, weblog.ROW_COUNT_SQL),
    (weblog.first_rows, weblog.FIRST_ROWS_SQL),
    (weblog.local_hour_counts, weblog.LOCAL_HOUR_COUNTS_SQL),
    (weblog.access_log_parse, weblog.ACCESS_LOG_PARSE_SQL),
    (weblog.lines_vs_tsv_union, weblog.LINES_VS_TSV_UNION_SQL),
    (meter.gap_fill, meter.GAP_FILL_SQL),
    (weblog.epoch_round_trip, weblog.EPOCH_ROUND_TRIP_SQL),
    (weblog.quarantine_rows, weblog.QUARANTINE_ROWS_SQL),
    (weblog.success_by_hour, weblog.SUCCESS_BY_HOUR_SQL),
    (weblog.top_urls_export, weblog.TOP_URLS_EXPORT_SQL),
    (weblog.sample_archive, weblog.SAMPLE_ARCHIVE_SQL),
    (weblog.sampled_hourly_estimate, weblog.SAMPLED_HOURLY_ESTIMATE_SQL),
    (weblog.daily_traffic, weblog.DAILY_TRAFFIC_SQL),
    (weblog.hourly_by_day, weblog.HOURLY_BY_DAY_SQL),
    (weblog.error_rate_by_hour, weblog.ERROR_RATE_BY_HOUR_SQL),
    (weblog.status_mix, weblog.STATUS_MIX_SQL),
    (weblog.peak_minutes, weblog.PEAK_MINUTES_SQL),
    (weblog.top_hosts, weblog.TOP_HOSTS_SQL),
    (weblog.bursty_hosts, weblog.BURSTY_HOSTS_SQL),
    (weblog.file_overlap_hosts, weblog.FILE_OVERLAP_HOSTS_SQL),
    (weblog.new_hosts_by_day, weblog.NEW_HOSTS_BY_DAY_SQL),
    (weblog.host_domain_rollup, weblog.HOST_DOMAIN_ROLLUP_SQL),
    (weblog.host_sessions, weblog.HOST_SESSIONS_SQL),
    (weblog.url_transitions, weblog.URL_TRANSITIONS_SQL),
    (weblog.not_found_urls, weblog.NOT_FOUND_URLS_SQL),
    (weblog.bytes_by_url, weblog.BYTES_BY_URL_SQL),
    (weblog.path_rollup, weblog.PATH_ROLLUP_SQL),
    (weblog.method_status_cube, weblog.METHOD_STATUS_CUBE_SQL),
    (weblog.exact_duplicates, weblog.EXACT_DUPLICATES_SQL),
    (weblog.heavy_hitter_urls, weblog.HEAVY_HITTER_URLS_SQL),
    (weblog.parquet_create_once, weblog.ACCESS_LOG_SQL),
    (weblog.verify_load, weblog.VERIFY_LOAD_SQL),
    (weblog.reconcile_counts, weblog.RECONCILE_COUNTS_SQL),
    (etl.archive_merge, ARCHIVE_SQL),
    (meter.split_date_time, meter.SPLIT_DATE_TIME_SQL),
    (meter.unmetered_energy, meter.UNMETERED_ENERGY_SQL),
    (meter.meter_flatten, meter.METER_FLATTEN_SQL),
    (meter.meter_conform, meter.METER_CONFORM_SQL),
    (meter.object_store_export, meter.METER_CONFORM_SQL),
    (meter.check_values, meter.CHECK_VALUES_SQL),
    (meter.profile_columns, meter.PROFILE_COLUMNS_SQL),
    (meter.missing_readings, meter.MISSING_READINGS_SQL),
    (meter.conflicting_readings, meter.CONFLICTING_READINGS_SQL),
    (meter.dedupe_readings, meter.DEDUPE_READINGS_SQL),
    (meter.daily_energy, meter.DAILY_ENERGY_SQL),
    (meter.hourly_profile, meter.HOURLY_PROFILE_SQL),
    (meter.monthly_summary, meter.MONTHLY_SUMMARY_SQL),
    (meter.submeter_shares, meter.SUBMETER_SHARES_SQL),
    (meter.power_factor, meter.POWER_FACTOR_SQL),
    (meter.peak_demand, meter.PEAK_DEMAND_SQL),
    (meter.rolling_hour_mean, meter.ROLLING_HOUR_MEAN_SQL),
    (meter.voltage_excursions, meter.VOLTAGE_EXCURSIONS_SQL),
    (meter.top_consumers, meter.TOP_CONSUMERS_SQL),
    (meter.voltage_quality, meter.VOLTAGE_QUALITY_SQL),
    (weblog.daily_visits, weblog.DAILY_VISITS_SQL),
    (meter.quarantine_lines, meter.QUARANTINE_LINES_SQL),
    (meter.readings_upsert, meter.READINGS_UPSERT_SQL),
    (meter.reading_history, meter.READING_HISTORY_SQL),
    (traffic.delivery_load, traffic.DELIVERY_LOAD_SQL),
    (traffic.weekly_retention, traffic.WEEKLY_RETENTION_SQL),
    (traffic.entry_exit_urls, traffic.ENTRY_EXIT_URLS_SQL),
]

ORDERED = [
    (weblog.success_by_url, weblog.SUCCESS_BY_URL_SQL),
    (weblog.url_counts_sorted, weblog.URL_COUNTS_SORTED_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same(job(spark, folder), duck(folder), sql)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", ORDERED, ids=[c[0].__name__ for c in ORDERED])
def test_sorted_reports_keep_their_order(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same(job(spark, folder), duck(folder), sql, ordered=True)
