"""Reference SQL (DuckDB dialect) for the access-line jobs, used to test them.

Each constant states what one job returns, written the plain way: windows are
expanded row by row and sessions come from ordered window functions.  The
tables are views under their own names; timestamps are compared in UTC.
"""

from eventlens.functions.logs import COMBINED_LOG_PATTERN, LOG_DATE_SHAPE

_P = COMBINED_LOG_PATTERN
_FIELDS = ["ip", "client", "user", "date_time", "request", "status", "bytes", "referer", "agent"]


def _field(i: int, name: str) -> str:
    g = f"regexp_extract(value, '{_P}', {i + 1})"
    if name == "ip":
        g = f"nullif({g}, '')"
    return f"CASE WHEN is_valid THEN {g} END AS {name}"


# Every access line parsed, with the derived request columns.
PARSED_LINES_CTE = f"""
m AS (
  SELECT line_id, make_timestamp(epoch_us(arrival_ts)) AS arrival_ts, file_name, value,
         coalesce(regexp_matches(value, '{_P}'), false) AS is_valid
  FROM access_lines
), f AS (
  SELECT *, {", ".join(_field(i, n) for i, n in enumerate(_FIELDS))}
  FROM m
), t AS (
  SELECT *,
    CASE WHEN regexp_matches(date_time, '{LOG_DATE_SHAPE}')
         THEN try_strptime(substr(date_time, 2, length(date_time) - 8), '%d/%b/%Y:%H:%M:%S') END AS event_ts,
    (CASE WHEN substr(date_time, -6, 1) = '-' THEN -1 ELSE 1 END)
      * (TRY_CAST(substr(date_time, -5, 2) AS INTEGER) * 3600 + TRY_CAST(substr(date_time, -3, 2) AS INTEGER) * 60) AS offset_s,
    string_split(rtrim(request, ' '), ' ') AS pieces
  FROM f
), lines AS (
  SELECT *,
    CASE WHEN is_valid AND len(pieces) = 3 THEN pieces[2] ELSE '[error]' END AS url_strict,
    CASE WHEN is_valid THEN coalesce(pieces[2], '[error]') ELSE 'error' END AS url,
    CASE WHEN is_valid THEN CAST(status AS INTEGER) ELSE 0 END AS status_code,
    CASE WHEN is_valid THEN ip ELSE 'error' END AS record_ip,
    CASE WHEN is_valid THEN agent ELSE 'error' END AS record_agent,
    CASE WHEN is_valid AND CAST(status AS INTEGER) BETWEEN 200 AND 299 THEN 'Success'
         WHEN is_valid AND CAST(status AS INTEGER) BETWEEN 500 AND 599 THEN 'Failure'
         ELSE 'Other' END AS outcome,
    CASE WHEN is_valid THEN substr(status, 1, 1) ELSE '0' END AS family,
    epoch_us(arrival_ts) // 1000000 AS arrival_s
  FROM t
)"""

PARSE_ACCESS_LOG_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT line_id, file_name, is_valid, {", ".join(_FIELDS)}, event_ts FROM lines"""

ACCESS_LOG_QUARANTINE_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT line_id, file_name, value FROM lines WHERE NOT is_valid"""

LOG_EVENT_TIME_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT line_id, event_ts, event_ts - to_seconds(offset_s) AS event_instant FROM lines WHERE is_valid"""

REQUEST_URLS_STRICT_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT line_id, url_strict AS url FROM lines"""

REQUEST_RECORDS_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT line_id, record_ip AS ip, url, status_code AS status, record_agent AS agent FROM lines"""

STATUS_OUTCOMES_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT line_id, outcome FROM lines"""

STATUS_FAMILIES_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT line_id, CAST(family = '2' AS INTEGER) AS success, CAST(family = '3' AS INTEGER) AS redirect,
       CAST(family IN ('4', '5') AS INTEGER) AS error FROM lines"""

_HOURS = f"""WITH {PARSED_LINES_CTE}, hours AS (
  SELECT *, make_timestamp((epoch_us(event_ts) // 3600000000) * 3600000000) AS window_start
  FROM lines WHERE is_valid AND event_ts IS NOT NULL)"""

HOURLY_STATUS_COUNTS_SQL = f"""{_HOURS}
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, status, count(*) AS count
FROM hours GROUP BY window_start, status ORDER BY window_start, status"""

HOURLY_OUTCOME_TOTALS_SQL = f"""{_HOURS}
SELECT window_start, count(*) FILTER (outcome = 'Success') AS successes,
       count(*) FILTER (outcome = 'Failure') AS failures, count(*) FILTER (outcome = 'Other') AS others,
       CASE WHEN count(*) FILTER (outcome = 'Success') > 0
            THEN count(*) FILTER (outcome = 'Failure') / count(*) FILTER (outcome = 'Success') END AS ratio
FROM hours GROUP BY window_start"""

TOP_URLS_HOURLY_SQL = f"""{_HOURS}, c AS (SELECT window_start, url_strict AS url, count(*) AS count FROM hours GROUP BY ALL)
SELECT * FROM (SELECT window_start, CAST(row_number() OVER (PARTITION BY window_start ORDER BY count DESC, url) AS INTEGER) AS rank,
  url, count FROM c) WHERE rank <= 10"""

TOP_FAILING_URLS_HOURLY_SQL = f"""{_HOURS}, c AS (
  SELECT window_start, url_strict AS url, count(*) AS failures FROM hours WHERE outcome = 'Failure' GROUP BY ALL)
SELECT * FROM (SELECT window_start, CAST(row_number() OVER (PARTITION BY window_start ORDER BY failures DESC, url) AS INTEGER) AS rank,
  url, failures FROM c) WHERE rank <= 10"""

TOP_CLIENTS_HOURLY_SQL = f"""{_HOURS}, tot AS (SELECT window_start, count(*) AS n FROM hours GROUP BY ALL),
c AS (SELECT window_start, ip, count(*) AS requests FROM hours WHERE ip IS NOT NULL GROUP BY ALL)
SELECT * FROM (SELECT c.window_start, CAST(row_number() OVER (PARTITION BY c.window_start ORDER BY requests DESC, ip) AS INTEGER) AS rank,
  ip, requests, requests / n AS share FROM c JOIN tot USING (window_start)) WHERE rank <= 10"""

BATCH_PREVIEW_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT * FROM (SELECT arrival_s AS batch_id,
  CAST(row_number() OVER (PARTITION BY arrival_s ORDER BY arrival_ts, line_id) AS INTEGER) AS position, line_id, value
  FROM lines) WHERE position <= 10"""

BATCH_ROW_COUNTS_SQL = """WITH b AS (SELECT epoch_us(arrival_ts) // 10000000 AS batch_id, count(*) AS rows FROM access_lines GROUP BY ALL)
SELECT batch_id, rows, CAST(sum(rows) OVER (ORDER BY batch_id) AS BIGINT) AS running_total FROM b"""

AGENT_COUNTS_JSON_ARCHIVE_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT arrival_s AS batch_id, record_agent AS agent, count(*) AS total FROM lines GROUP BY ALL"""

LATEST_REQUEST_BY_IP_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT record_ip AS ip, arg_max(url, (arrival_ts, line_id)) AS url, arg_max(status_code, (arrival_ts, line_id)) AS status,
       arg_max(record_agent, (arrival_ts, line_id)) AS agent, max(arrival_ts) AS arrival_ts
FROM lines WHERE record_ip IS NOT NULL GROUP BY record_ip"""

LATEST_REQUEST_UPSERT_SQL = f"""WITH {PARSED_LINES_CTE}, cand AS (
  SELECT ip, url, status, agent, make_timestamp(epoch_us(updated_ts)) AS stamp, 0 AS src, NULL::BIGINT AS line_id FROM request_latest
  UNION ALL
  SELECT record_ip, url, status_code, record_agent, arrival_ts, 1, line_id FROM lines WHERE record_ip IS NOT NULL)
SELECT ip, url, status, agent, stamp AS updated_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY ip ORDER BY stamp DESC, src DESC, line_id DESC NULLS LAST) AS r FROM cand)
WHERE r = 1"""

_SLIDING = f"""WITH {PARSED_LINES_CTE}, w AS (
  SELECT e AS k, url_strict AS url FROM lines, range(arrival_s + 1, arrival_s + 301) AS r(e)),
c AS (SELECT k, url, count(*) AS count FROM w GROUP BY ALL)"""

SLIDING_URL_COUNTS_SQL = f"""{_SLIDING}
SELECT make_timestamp((k - 300) * 1000000) AS window_start, make_timestamp(k * 1000000) AS window_end, url, count FROM c"""

TOP_URLS_SLIDING_SQL = f"""{_SLIDING}
SELECT * FROM (SELECT make_timestamp((k - 300) * 1000000) AS window_start, make_timestamp(k * 1000000) AS window_end,
  CAST(row_number() OVER (PARTITION BY k ORDER BY count DESC, url) AS INTEGER) AS rank, url, count FROM c) WHERE rank <= 10"""

_OUTCOME_WINDOWS = f"""WITH {PARSED_LINES_CTE}, w AS (
  SELECT e AS k, outcome FROM lines, range(arrival_s // 3 + 1, (arrival_s + 3) // 3 + 1) AS r(e))"""

WINDOWED_OUTCOME_COUNTS_SQL = f"""{_OUTCOME_WINDOWS}
SELECT make_timestamp(k * 3000000) AS window_end, outcome, count(*) AS count FROM w GROUP BY ALL"""

ERROR_RATIO_ALARMS_SQL = f"""{_OUTCOME_WINDOWS}, span AS (SELECT min(arrival_s) // 3 + 1 AS lo, max(arrival_s) // 3 + 1 AS hi FROM lines),
ends AS (SELECT e AS k FROM span, range(lo, hi + 1) AS r(e)),
c AS (SELECT k, count(*) FILTER (outcome = 'Success') AS s, count(*) FILTER (outcome = 'Failure') AS f FROM w GROUP BY k),
v AS (SELECT k, coalesce(s, 0) AS successes, coalesce(f, 0) AS failures FROM ends LEFT JOIN c USING (k))
SELECT make_timestamp(k * 3000000) AS window_end, successes, failures,
  CASE WHEN successes + failures = 0 THEN 'NO_TRAFFIC' WHEN successes + failures <= 100 THEN 'LOW_VOLUME'
       WHEN successes = 0 OR failures / successes > 0.5 THEN 'ALARM' ELSE 'OK' END AS verdict FROM v"""

OUTAGE_PERIODS_SQL = f"""WITH a AS ({ERROR_RATIO_ALARMS_SQL}),
n AS (SELECT epoch_us(window_end) // 3000000 AS k FROM a WHERE verdict = 'NO_TRAFFIC'),
g AS (SELECT k, k - row_number() OVER (ORDER BY k) AS run FROM n)
SELECT make_timestamp((min(k) * 3 - 3) * 1000000) AS outage_start, make_timestamp(max(k) * 3000000) AS outage_end,
       count(*) AS windows FROM g GROUP BY run"""

ALARM_EPISODES_SQL = f"""WITH a AS ({ERROR_RATIO_ALARMS_SQL}),
n AS (SELECT epoch_us(window_end) // 3000000 AS k, successes, failures FROM a WHERE verdict = 'ALARM'),
g AS (SELECT *, k - row_number() OVER (ORDER BY k) AS run FROM n)
SELECT make_timestamp((min(k) * 3 - 3) * 1000000) AS episode_start, make_timestamp(max(k) * 3000000) AS episode_end,
       count(*) AS windows, CAST(sum(successes) AS BIGINT) AS successes, CAST(sum(failures) AS BIGINT) AS failures
FROM g GROUP BY run"""


def _sessions(clock: str, where: str) -> str:
    return f"""WITH {PARSED_LINES_CTE}, r AS (
  SELECT record_ip AS ip, {clock} AS ts, line_id, url, family FROM lines {where}),
o AS (SELECT *, lag(ts) OVER (PARTITION BY ip ORDER BY ts, line_id) AS prev FROM r),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(ts) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
        OVER (PARTITION BY ip ORDER BY ts, line_id ROWS UNBOUNDED PRECEDING) AS sid FROM o),
n AS (SELECT *, row_number() OVER (PARTITION BY ip, sid ORDER BY ts, line_id) AS pos FROM s)
SELECT ip, min(ts) AS session_start, max(ts) AS session_end, count(*) AS session_length,
  list(url ORDER BY ts, line_id) FILTER (pos <= 10) AS click_stream,
  count(*) FILTER (family = '2') AS successes, count(*) FILTER (family = '3') AS redirects,
  count(*) FILTER (family IN ('4', '5')) AS errors
FROM n GROUP BY ip, sid"""


SESSION_WINDOWS_SQL = _sessions("arrival_ts", "")
SESSION_WINDOWS_EVENT_TIME_SQL = _sessions("event_ts", "WHERE is_valid AND event_ts IS NOT NULL")
IP_SESSIONS_SQL = f"""SELECT * FROM ({SESSION_WINDOWS_SQL})
WHERE session_end >= (SELECT make_timestamp(epoch_us(max(arrival_ts))) FROM access_lines) - INTERVAL 30 MINUTE"""
SESSION_LENGTH_HISTOGRAM_SQL = f"""SELECT session_length, count(*) AS sessions FROM ({SESSION_WINDOWS_SQL}) GROUP BY ALL"""

IP_CLICK_STREAMS_SQL = f"""WITH {PARSED_LINES_CTE}, n AS (
  SELECT record_ip AS ip, arrival_ts AS ts, line_id, url, family,
         row_number() OVER (PARTITION BY record_ip ORDER BY arrival_ts, line_id) AS pos FROM lines)
SELECT ip, count(*) AS session_length, list(url ORDER BY ts, line_id) FILTER (pos <= 10) AS click_stream,
  count(*) FILTER (family = '2') AS successes, count(*) FILTER (family = '3') AS redirects,
  count(*) FILTER (family IN ('4', '5')) AS errors
FROM n GROUP BY ip"""

TEXT_FILE_SOURCE_SQL = "SELECT file_name, line_id, value FROM access_lines"

ARRIVAL_LATENESS_HOURLY_SQL = f"""WITH {PARSED_LINES_CTE}, d AS (
  SELECT arrival_ts, epoch_us(arrival_ts) - epoch_us(event_ts - to_seconds(offset_s)) AS lag
  FROM lines WHERE is_valid AND event_ts IS NOT NULL)
SELECT make_timestamp((epoch_us(arrival_ts) // 3600000000) * 3600000000) AS window_start, count(*) AS lines,
  count(*) FILTER (lag > 600000000) AS late_lines, CAST(floor(max(lag) / 1000000) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY ALL"""

HOURLY_STATUS_COUNTS_BY_SERVER_SQL = f"""{_HOURS}
SELECT window_start, split_part(file_name, '/', 1) AS server, status, count(*) AS count FROM hours GROUP BY ALL"""

REPLAYED_LINES_SQL = """WITH r AS (SELECT line_id, make_timestamp(epoch_us(arrival_ts)) AS arrival_ts, value,
  first_value(line_id) OVER (PARTITION BY value ORDER BY arrival_ts, line_id) AS first_line_id,
  first_value(make_timestamp(epoch_us(arrival_ts))) OVER (PARTITION BY value ORDER BY arrival_ts, line_id) AS first_arrival_ts
  FROM access_lines)
SELECT line_id, arrival_ts, first_line_id, first_arrival_ts FROM r WHERE line_id <> first_line_id"""

PAGE_TRANSITIONS_SQL = f"""WITH {PARSED_LINES_CTE}, n AS (
  SELECT url AS to_url, lag(url) OVER w AS from_url, arrival_ts - lag(arrival_ts) OVER w AS pause
  FROM lines WHERE record_ip <> 'error' WINDOW w AS (PARTITION BY record_ip ORDER BY arrival_ts, line_id)
), c AS (SELECT from_url, to_url, count(*) AS transitions FROM n WHERE pause <= INTERVAL 30 MINUTE GROUP BY ALL)
SELECT from_url, to_url, transitions, transitions / sum(transitions) OVER (PARTITION BY from_url) AS share FROM c"""

ALARM_NOTIFICATIONS_SQL = f"""WITH RECURSIVE a AS ({ERROR_RATIO_ALARMS_SQL}),
c AS (SELECT *, verdict AS kind FROM a WHERE verdict IN ('ALARM', 'NO_TRAFFIC')),
sent AS (
  SELECT kind, min(window_end) AS sent_at FROM c GROUP BY kind
  UNION ALL
  SELECT kind, (SELECT min(window_end) FROM c WHERE c.kind = sent.kind AND c.window_end >= sent.sent_at + INTERVAL 30 MINUTE)
  FROM sent WHERE sent_at IS NOT NULL
), runs AS (
  SELECT kind, sent_at, lead(sent_at) OVER (PARTITION BY kind ORDER BY sent_at) AS until FROM sent WHERE sent_at IS NOT NULL
), held AS (
  SELECT r.kind, r.sent_at, count(*) - 1 AS held_back FROM runs r JOIN c
  ON c.kind = r.kind AND c.window_end >= r.sent_at AND (r.until IS NULL OR c.window_end < r.until) GROUP BY ALL
)
SELECT h.sent_at, h.kind, c.successes, c.failures, h.held_back FROM held h JOIN c ON c.kind = h.kind AND c.window_end = h.sent_at"""
