"""Reference SQL (DuckDB dialect) for the post jobs, used to test them."""

# Tokens of every post: trailing spaces dropped, split on single spaces; spaces alone give none.
TOKENS_CTE = """
p AS (SELECT post_id, make_timestamp(epoch_us(arrival_ts)) AS arrival_ts, make_timestamp(epoch_us(created_at)) AS created_at, text,
        CASE WHEN text IS NULL OR (length(text) > 0 AND rtrim(text, ' ') = '') THEN []::VARCHAR[]
             ELSE string_split(rtrim(text, ' '), ' ') END AS toks
      FROM post_feed),
tok AS (SELECT post_id, arrival_ts, created_at, CAST(i AS INTEGER) AS position, toks[i + 1] AS token
        FROM p, range(0, len(toks)) AS r(i))"""

POST_SOURCE_SQL = """SELECT post_id, make_timestamp(epoch_us(created_at)) AS created_at, make_timestamp(epoch_us(arrival_ts)) AS arrival_ts,
  "user".name AS user_name, text, lang FROM post_feed"""

FORMAT_POSTS_SQL = """SELECT post_id, text, '[' || coalesce("user".name, 'null') || ']: ' || coalesce(text, 'null') AS rendered
FROM post_feed"""

POST_TOKENS_SQL = f"""WITH {TOKENS_CTE} SELECT post_id, position, token FROM tok"""

POST_LENGTHS_SQL = """SELECT post_id,
  CAST(2 * length(text) - length(regexp_replace(text, '[\\x{10000}-\\x{10FFFF}]', '', 'g')) AS INTEGER) AS length
FROM post_feed"""

POST_PREVIEW_SQL = """SELECT * FROM (SELECT epoch_us(arrival_ts) // 1000000 AS batch_id,
  CAST(row_number() OVER (PARTITION BY epoch_us(arrival_ts) // 1000000 ORDER BY arrival_ts, post_id) AS INTEGER) AS position,
  post_id, '[' || coalesce("user".name, 'null') || ']: ' || coalesce(text, 'null') AS line FROM post_feed)
WHERE position <= 10"""

CAPPED_POST_ARCHIVE_SQL = """WITH b AS (SELECT epoch_us(arrival_ts) // 1000000 AS batch_id, count(*) AS n FROM post_feed GROUP BY ALL),
r AS (SELECT batch_id, sum(n) OVER (ORDER BY batch_id) - n AS before FROM b)
SELECT epoch_us(arrival_ts) // 1000000 AS batch_id, post_id, coalesce(text, 'null') AS text
FROM post_feed WHERE epoch_us(arrival_ts) // 1000000 IN (SELECT batch_id FROM r WHERE before <= 1000)"""

RUNNING_POST_LENGTH_STATS_SQL = """WITH l AS (
  SELECT epoch_us(arrival_ts) // 1000000 AS batch_id,
         2 * length(text) - length(regexp_replace(text, '[\\x{10000}-\\x{10FFFF}]', '', 'g')) AS len
  FROM post_feed WHERE text IS NOT NULL),
b AS (SELECT batch_id, count(*) AS n, sum(len) AS chars, min(len) AS lo, max(len) AS hi FROM l GROUP BY ALL),
r AS (SELECT batch_id, sum(n) OVER w AS total_posts, sum(chars) OVER w AS total_chars, min(lo) OVER w AS min_length,
        max(hi) OVER w AS max_length FROM b WINDOW w AS (ORDER BY batch_id ROWS UNBOUNDED PRECEDING))
SELECT batch_id, CAST(total_posts AS BIGINT) AS total_posts, CAST(total_chars AS BIGINT) AS total_chars,
  CAST(min_length AS INTEGER) AS min_length, CAST(max_length AS INTEGER) AS max_length,
  CAST(total_chars // total_posts AS BIGINT) AS avg_length FROM r"""


def _sliding_tokens(where: str, size: int, slide: int) -> str:
    return f"""WITH {TOKENS_CTE}, t AS (SELECT arrival_ts, lower(token) AS token FROM tok WHERE {where}),
w AS (SELECT e AS k, token FROM t, range(epoch_us(arrival_ts) // 1000000 // {slide} + 1,
        (epoch_us(arrival_ts) // 1000000 + {size}) // {slide} + 1) AS r(e)),
c AS (SELECT k, token, count(*) AS count FROM w GROUP BY ALL)
SELECT * FROM (SELECT make_timestamp((k * {slide} - {size}) * 1000000) AS window_start, make_timestamp(k * {slide} * 1000000) AS window_end,
  CAST(row_number() OVER (PARTITION BY k ORDER BY count DESC, token) AS INTEGER) AS rank, token, count FROM c) WHERE rank <= 10"""


TOP_HASHTAGS_SLIDING_SQL = _sliding_tokens("starts_with(token, '#')", 300, 1)
TOP_WORDS_SLIDING_SQL = _sliding_tokens("NOT starts_with(token, '#')", 30, 4)

POST_HASHTAGS_SQL = f"""WITH {TOKENS_CTE} SELECT post_id, position, lower(token) AS hashtag FROM tok WHERE starts_with(token, '#')"""
POST_WORDS_SQL = f"""WITH {TOKENS_CTE} SELECT post_id, position, lower(token) AS word FROM tok WHERE NOT starts_with(token, '#')"""

HOURLY_HASHTAG_COUNTS_SQL = f"""WITH {TOKENS_CTE}
SELECT make_timestamp((epoch_us(created_at) // 3600000000) * 3600000000) AS window_start, lower(token) AS hashtag, count(*) AS count
FROM tok WHERE starts_with(token, '#') GROUP BY ALL"""

RELATED_HASHTAGS_SQL = f"""WITH {TOKENS_CTE}, h AS (SELECT DISTINCT post_id, lower(token) AS tag FROM tok WHERE token LIKE '#%'),
u AS (SELECT tag, count(*) AS n FROM h GROUP BY ALL),
b AS (SELECT x.tag AS hashtag, y.tag AS related, count(*) AS posts FROM h x JOIN h y ON x.post_id = y.post_id AND x.tag <> y.tag GROUP BY ALL),
s AS (SELECT hashtag, related, posts, posts / (u1.n + u2.n - posts) AS similarity
      FROM b JOIN u u1 ON u1.tag = hashtag JOIN u u2 ON u2.tag = related)
SELECT hashtag, CAST(row_number() OVER (PARTITION BY hashtag ORDER BY similarity DESC, related) AS INTEGER) AS rank, related, posts, similarity
FROM s QUALIFY rank <= 10"""
