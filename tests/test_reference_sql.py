"""Each job equals its reference SQL on the test tables, including the odd-rows copy."""
import pytest

from eventlens.plans import access as A
from eventlens.plans import access_sql as AS
from eventlens.plans import posts as P
from eventlens.plans import posts_sql as PS
from tests.compare import duck, duck_rows, spark_rows
from tests.conftest import data_dir

CASES = {
    "parse_access_log": (A.parse_access_log, AS.PARSE_ACCESS_LOG_SQL),
    "access_log_quarantine": (A.access_log_quarantine, AS.ACCESS_LOG_QUARANTINE_SQL),
    "log_event_time": (A.log_event_time, AS.LOG_EVENT_TIME_SQL),
    "request_urls_strict": (A.request_urls_strict, AS.REQUEST_URLS_STRICT_SQL),
    "request_records": (A.request_records, AS.REQUEST_RECORDS_SQL),
    "status_outcomes": (A.status_outcomes, AS.STATUS_OUTCOMES_SQL),
    "status_families": (A.status_families, AS.STATUS_FAMILIES_SQL),
    "hourly_status_counts": (A.hourly_status_counts, AS.HOURLY_STATUS_COUNTS_SQL),
    "hourly_outcome_totals": (A.hourly_outcome_totals, AS.HOURLY_OUTCOME_TOTALS_SQL),
    "top_urls_hourly": (A.top_urls_hourly, AS.TOP_URLS_HOURLY_SQL),
    "top_failing_urls_hourly": (A.top_failing_urls_hourly, AS.TOP_FAILING_URLS_HOURLY_SQL),
    "top_clients_hourly": (A.top_clients_hourly, AS.TOP_CLIENTS_HOURLY_SQL),
    "batch_preview": (A.batch_preview, AS.BATCH_PREVIEW_SQL),
    "batch_row_counts": (A.batch_row_counts, AS.BATCH_ROW_COUNTS_SQL),
    "agent_counts_json_archive": (A.agent_counts_json_archive, AS.AGENT_COUNTS_JSON_ARCHIVE_SQL),
    "latest_request_by_ip": (A.latest_request_by_ip, AS.LATEST_REQUEST_BY_IP_SQL),
    "latest_request_upsert": (A.latest_request_upsert, AS.LATEST_REQUEST_UPSERT_SQL),
    "sliding_url_counts": (A.sliding_url_counts, AS.SLIDING_URL_COUNTS_SQL),
    "top_urls_sliding": (A.top_urls_sliding, AS.TOP_URLS_SLIDING_SQL),
    "windowed_outcome_counts": (A.windowed_outcome_counts, AS.WINDOWED_OUTCOME_COUNTS_SQL),
    "error_ratio_alarms": (A.error_ratio_alarms, AS.ERROR_RATIO_ALARMS_SQL),
    "outage_periods": (A.outage_periods, AS.OUTAGE_PERIODS_SQL),
    "alarm_episodes": (A.alarm_episodes, AS.ALARM_EPISODES_SQL),
    "page_transitions": (A.page_transitions, AS.PAGE_TRANSITIONS_SQL),
    "alarm_notifications": (A.alarm_notifications, AS.ALARM_NOTIFICATIONS_SQL),
    "session_windows": (A.session_windows, AS.SESSION_WINDOWS_SQL),
    "session_windows_event_time": (A.session_windows_event_time, AS.SESSION_WINDOWS_EVENT_TIME_SQL),
    "ip_sessions": (A.ip_sessions, AS.IP_SESSIONS_SQL),
    "ip_click_streams": (A.ip_click_streams, AS.IP_CLICK_STREAMS_SQL),
    "session_length_histogram": (A.session_length_histogram, AS.SESSION_LENGTH_HISTOGRAM_SQL),
    "text_file_source": (A.text_file_source, AS.TEXT_FILE_SOURCE_SQL),
    "arrival_lateness_hourly": (A.arrival_lateness_hourly, AS.ARRIVAL_LATENESS_HOURLY_SQL),
    "hourly_status_counts_by_server": (A.hourly_status_counts_by_server, AS.HOURLY_STATUS_COUNTS_BY_SERVER_SQL),
    "replayed_lines": (A.replayed_lines, AS.REPLAYED_LINES_SQL),
    "post_source": (P.post_source, PS.POST_SOURCE_SQL),
    "format_posts": (P.format_posts, PS.FORMAT_POSTS_SQL),
    "post_tokens": (P.post_tokens, PS.POST_TOKENS_SQL),
    "post_hashtags": (P.post_hashtags, PS.POST_HASHTAGS_SQL),
    "post_words": (P.post_words, PS.POST_WORDS_SQL),
    "post_lengths": (P.post_lengths, PS.POST_LENGTHS_SQL),
    "hourly_hashtag_counts": (P.hourly_hashtag_counts, PS.HOURLY_HASHTAG_COUNTS_SQL),
    "related_hashtags": (P.related_hashtags, PS.RELATED_HASHTAGS_SQL),
    "post_preview": (P.post_preview, PS.POST_PREVIEW_SQL),
    "capped_post_archive": (P.capped_post_archive, PS.CAPPED_POST_ARCHIVE_SQL),
    "running_post_length_stats": (P.running_post_length_stats, PS.RUNNING_POST_LENGTH_STATS_SQL),
    "top_hashtags_sliding": (P.top_hashtags_sliding, PS.TOP_HASHTAGS_SLIDING_SQL),
    "top_words_sliding": (P.top_words_sliding, PS.TOP_WORDS_SLIDING_SQL),
}

# Preview rows tie on repeated deliveries, which may come in either order.
UNORDERED_TIES = {"post_preview"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    path = data_dir(folder)
    got = spark_rows(job(spark, path))
    want = duck_rows(duck(path), sql)
    if name in UNORDERED_TIES:
        got = sorted(tuple(r[:1] + r[2:]) for r in got)
        want = sorted(tuple(r[:1] + r[2:]) for r in want)
    assert len(got) == len(want)
    assert got == want
