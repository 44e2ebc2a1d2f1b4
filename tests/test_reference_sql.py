"""Request queries against their DuckDB reference SQL, on the odd tables and sf0.001."""

import duckdb
import pytest

from clickpulse.functions import normalize_host
from clickpulse.plans import lines as line_plans
from clickpulse.plans import requests as request_plans

from tests.conftest import duck_rows, rows_of
from tests.test_functions import HOST_CASES

CASES = [
    ("decode_redirects", request_plans.DECODE_REDIRECTS_SQL),
    ("link_report", request_plans.LINK_REPORT_SQL),
    ("normalize_hosts", request_plans.NORMALIZE_HOSTS_SQL),
    ("explode_hosts", request_plans.EXPLODE_HOSTS_SQL),
    ("host_minute_counts", request_plans.HOST_MINUTE_COUNTS_SQL),
    ("daily_host_totals", request_plans.DAILY_HOST_TOTALS_SQL),
    ("first_visit_share", request_plans.FIRST_VISIT_SHARE_SQL),
    ("host_flows", request_plans.HOST_FLOWS_SQL),
    ("country_daily_requests", request_plans.COUNTRY_DAILY_REQUESTS_SQL),
    ("daily_distinct_counts", request_plans.DAILY_DISTINCT_COUNTS_SQL),
    ("hourly_host_frequencies", request_plans.HOURLY_HOST_FREQUENCIES_SQL),
    ("daily_top_hosts", request_plans.DAILY_TOP_HOSTS_SQL),
    ("window_host_frequencies", request_plans.WINDOW_HOST_FREQUENCIES_SQL),
    ("window_heavy_hitters", request_plans.WINDOW_HEAVY_HITTERS_SQL),
    ("sliding_top_hosts", request_plans.SLIDING_TOP_HOSTS_SQL),
    ("window_distinct_stats_exact", request_plans.WINDOW_DISTINCT_STATS_EXACT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_request_queries_match_reference_sql(spark, request, folder, name, sql):
    data_dir = request.getfixturevalue(folder)
    assert rows_of(getattr(request_plans, name)(spark, data_dir)) == duck_rows(data_dir, sql)


def test_host_pattern_agrees_on_edge_cases(spark):
    con = duckdb.connect()
    urls = [u for u, _ in HOST_CASES] + ["http://256.1.1.1/", "http://1.2.3.4:80/", "http://a-.b/", "http:///x"]
    sql = f"SELECT {request_plans.host_sql('url')} FROM (SELECT CAST(? AS VARCHAR) AS url)"
    got = {u: con.execute(sql, [u]).fetchone()[0] for u in urls}
    spark_hosts = {r.url: r.host for r in spark.createDataFrame([(u,) for u in urls], "url string")
                   .select("url", normalize_host("url").alias("host")).collect()}
    assert got == spark_hosts


LINE_CASES = [
    ("keep_json_objects", line_plans.KEEP_JSON_OBJECTS_SQL),
    ("quarantined_lines", line_plans.QUARANTINED_LINES_SQL),
    ("feed_decode_counts", line_plans.FEED_DECODE_COUNTS_SQL),
    ("replay_archive_job", line_plans.REPLAY_ARCHIVE_SQL),
    ("archive_year_counts", line_plans.ARCHIVE_YEAR_COUNTS_SQL),
    ("decode_requests", line_plans.DECODE_REQUESTS_SQL),
    ("clean_click_table", line_plans.CLEAN_CLICKS_SQL),
    ("union_click_sources", line_plans.UNION_CLICK_SOURCES_SQL),
    ("host_traffic_by_arrival", line_plans.HOST_TRAFFIC_BY_ARRIVAL_SQL),
    ("host_traffic_backfill", line_plans.HOST_TRAFFIC_BACKFILL_SQL),
    ("late_request_counts", line_plans.LATE_REQUEST_COUNTS_SQL),
    ("sliding_top_hosts_by_arrival", line_plans.SLIDING_TOP_HOSTS_BY_ARRIVAL_SQL),
    ("top_hosts_backfill", line_plans.TOP_HOSTS_BACKFILL_SQL),
]


@pytest.mark.parametrize("name,sql", LINE_CASES, ids=[c[0] for c in LINE_CASES])
@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_line_queries_match_reference_sql(spark, request, folder, name, sql):
    data_dir = request.getfixturevalue(folder)
    assert rows_of(getattr(line_plans, name)(spark, data_dir)) == duck_rows(data_dir, sql)
