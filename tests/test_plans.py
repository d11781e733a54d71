"""Physical plans keep the properties the jobs rely on at scale."""
import contextlib
import io

import pytest

from eventlens.functions.logs import COMBINED_LOG_PATTERN
from eventlens.plans import access as A
from eventlens.plans import learning as LJ
from eventlens.plans import posts as P
from eventlens.plans import transports as TJ
from tests.conftest import data_dir

JOBS = {
    "parse_access_log": A.parse_access_log,
    "hourly_status_counts": A.hourly_status_counts,
    "top_urls_hourly": A.top_urls_hourly,
    "top_clients_hourly": A.top_clients_hourly,
    "batch_preview": A.batch_preview,
    "batch_row_counts": A.batch_row_counts,
    "latest_request_upsert": A.latest_request_upsert,
    "top_urls_sliding": A.top_urls_sliding,
    "error_ratio_alarms": A.error_ratio_alarms,
    "outage_periods": A.outage_periods,
    "session_windows": A.session_windows,
    "ip_click_streams": A.ip_click_streams,
    "broker_top_urls": TJ.broker_top_urls,
    "top_hashtags_sliding": P.top_hashtags_sliding,
    "capped_post_archive": P.capped_post_archive,
    "running_post_length_stats": P.running_post_length_stats,
    "kmeans_stream_predict": LJ.kmeans_stream_predict,
    "regression_stream_predict": LJ.regression_stream_predict,
}

TOP_K = {"top_urls_hourly", "top_clients_hourly", "batch_preview", "top_urls_sliding", "broker_top_urls", "top_hashtags_sliding"}


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_cartesian_or_nested_loop_join(spark, name):
    text = plan(JOBS[name](spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


@pytest.mark.parametrize("name", sorted(TOP_K))
def test_top_k_is_limited_before_the_shuffle(spark, name):
    text = plan(JOBS[name](spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in text and ", Partial" in text


def test_log_pattern_runs_once_per_line(spark):
    text = plan(A.hourly_status_counts(spark, data_dir("sf0.001")))
    # The pattern appears in the one projection that parses (fast path and NUL fallback),
    # never in a filter.
    filters = [line for line in text.splitlines() if line.startswith("Condition")]
    assert not any(COMBINED_LOG_PATTERN[:20] in line for line in filters)


def test_scan_reads_only_needed_columns(spark):
    text = plan(A.status_outcomes(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<line_id:bigint,value:string>" in text


def test_channel_filter_reaches_the_scan(spark):
    text = plan(LJ.parse_vectors(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(channel), EqualTo(channel,train)]" in text
