"""Reference SQL (DuckDB dialect) for the jobs whose results SQL can state.

Each constant is a complete query over the stored tables registered as
views under their own names.  The tests run it in DuckDB and compare the
rows with the Spark job.  The shared prelude decodes each distinct message
(invalid UTF-8 bytes become U+FFFD; the repair covers the invalid byte runs
the exports carry), splits it on every comma with trailing empty fields
dropped, and keeps usable messages (eight fields or more).
"""

# White space trimmed from numeric fields, and the plain decimal pattern.
_WS = "' ' || chr(9) || chr(13) || chr(10) || chr(12) || chr(11)"
_DEC = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"


def _f(i: int) -> str:
    """Field ``i`` (0-based) of the split line."""
    return f"fields[{i + 1}]"


def _num(i: int) -> str:
    t = f"trim({_f(i)}, {_WS})"
    return f"(CASE WHEN regexp_full_match({t}, {_DEC}) THEN CAST({t} AS DOUBLE) END)"


def _date(i: int) -> str:
    return (
        f"(CASE WHEN regexp_full_match({_f(i)}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({_f(i)}, '%Y-%m-%d') AS DATE) END)"
    )


def _utc_day(ts: str = '"timestamp"') -> str:
    return f"CAST(timezone('UTC', {ts}) AS DATE)"


def _bucket(seconds: int, ts: str = '"timestamp"') -> str:
    return f"to_timestamp(floor(epoch({ts}) / {seconds}) * {seconds})"


_SPLIT = """
  CASE WHEN line IS NULL THEN NULL
       WHEN line = '' THEN ['']
       WHEN rtrim(line, ',') = '' THEN CAST([] AS VARCHAR[])
       ELSE string_split(rtrim(line, ','), ',') END"""

_DECODE = """
  CASE WHEN value IS NULL THEN NULL
       ELSE coalesce(try(decode(value)),
                     decode(from_hex(replace(hex(value), 'FFC3', 'EFBFBDEFBFBD')))) END"""

# Distinct messages, decoded and split; then the usable ones.
PRELUDE = f"""
WITH msgs AS (
  SELECT DISTINCT ON (topic, "partition", "offset")
         topic, "partition", "offset", "timestamp", timestampType, key, value
  FROM flight_messages
), decoded AS (
  SELECT *, {_DECODE} AS line FROM msgs
), split_msgs AS (
  SELECT *, {_SPLIT} AS fields FROM decoded
), usable AS (
  SELECT *, fields[7] AS origin, fields[8] AS dest FROM split_msgs WHERE len(fields) >= 8
), endpoints AS (
  SELECT topic, "partition", "offset", "timestamp", origin AS airport_code, 1 AS dep, 0 AS arr FROM usable
  UNION ALL
  SELECT topic, "partition", "offset", "timestamp", dest, 0, 1 FROM usable
), totals AS (
  SELECT airport_code, count(*) AS flight_count FROM endpoints GROUP BY airport_code
)
"""

AIRPORT_TOTALS = PRELUDE + "SELECT * FROM totals"

TOP_AIRPORTS = PRELUDE + """
SELECT CAST(row_number() OVER (ORDER BY flight_count DESC, airport_code) AS INT) AS rank,
       airport_code, flight_count
FROM totals ORDER BY flight_count DESC, airport_code LIMIT 10"""

AIRPORT_DEPARTURES_ARRIVALS = PRELUDE + """
SELECT airport_code, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(count(*) AS BIGINT) AS total
FROM endpoints GROUP BY airport_code"""

AIRPORT_CONNECTIVITY = PRELUDE + """
SELECT airport_code,
       CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       (SELECT count(DISTINCT dest) FROM usable u WHERE u.origin = e.airport_code) AS out_routes,
       (SELECT count(DISTINCT origin) FROM usable u WHERE u.dest = e.airport_code) AS in_routes
FROM endpoints e GROUP BY airport_code"""

ROUTE_COUNTS = PRELUDE + "SELECT origin, dest, count(*) AS flights FROM usable GROUP BY origin, dest"

TOP_ROUTES = PRELUDE + """
SELECT CAST(row_number() OVER (ORDER BY flights DESC, origin, dest) AS INT) AS rank, origin, dest, flights
FROM (SELECT origin, dest, count(*) AS flights FROM usable GROUP BY origin, dest)
ORDER BY flights DESC, origin, dest LIMIT 10"""

TOP_AIRPORTS_PER_TOPIC = PRELUDE + """
SELECT topic, CAST(rank AS INT) AS rank, airport_code, flight_count FROM (
  SELECT topic, airport_code, count(*) AS flight_count,
         row_number() OVER (PARTITION BY topic ORDER BY count(*) DESC, airport_code) AS rank
  FROM endpoints GROUP BY topic, airport_code) WHERE rank <= 10"""

CARRIER_SHARE_BY_AIRPORT = PRELUDE + f"""
SELECT origin, carrier, departures, departures / sum(departures) OVER (PARTITION BY origin) AS share
FROM (SELECT origin, {_f(4)} AS carrier, count(*) AS departures FROM usable GROUP BY 1, 2)"""

FORMAT_RESULT_LINES = PRELUDE + "SELECT airport_code || ', ' || CAST(flight_count AS VARCHAR) AS line FROM totals"

FIRST_SEEN_AIRPORTS = PRELUDE + """
SELECT airport_code, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       count(DISTINCT (topic, "partition", "offset")) AS messages
FROM endpoints GROUP BY airport_code"""

DEDUPLICATED_AIRPORT_TOTALS = f"""
WITH vals AS (SELECT DISTINCT value FROM flight_messages WHERE value IS NOT NULL),
decoded AS (SELECT {_DECODE} AS line FROM vals),
split_msgs AS (SELECT {_SPLIT} AS fields FROM decoded),
usable AS (SELECT fields[7] AS origin, fields[8] AS dest FROM split_msgs WHERE len(fields) >= 8)
SELECT airport_code, count(*) AS flight_count FROM (
  SELECT origin AS airport_code FROM usable UNION ALL SELECT dest FROM usable) GROUP BY airport_code"""

CARRIER_DELAY_REPORT = PRELUDE + f"""
SELECT carrier, count(*) AS flights, count(*) FILTER (WHERE c = 1) AS cancelled,
       avg(dep) FILTER (WHERE c IS DISTINCT FROM 1) AS avg_dep_delay,
       avg(arr) FILTER (WHERE c IS DISTINCT FROM 1) AS avg_arr_delay
FROM (SELECT {_f(4)} AS carrier, {_num(11)} AS c, {_num(8)} AS dep, {_num(10)} AS arr FROM usable)
GROUP BY carrier"""

ORIGIN_DELAY_REPORT = PRELUDE + f"""
SELECT origin, count(*) AS departures, count(dep) AS timed, avg(dep) AS avg_dep_delay,
       CASE WHEN count(dep) > 0 THEN count(*) FILTER (WHERE dep > 15) / count(dep) END AS delayed_share
FROM (SELECT origin, {_num(8)} AS dep FROM usable) GROUP BY origin"""

WEEKDAY_DELAY_REPORT = PRELUDE + f"""
SELECT CAST(dow AS INT) AS day_of_week, count(*) AS flights,
       CASE WHEN count(*) FILTER (WHERE c IN (0, 1)) > 0
            THEN count(*) FILTER (WHERE c = 1) / count(*) FILTER (WHERE c IN (0, 1)) END AS cancel_rate,
       avg(arr) FILTER (WHERE c IS DISTINCT FROM 1) AS avg_arr_delay
FROM (SELECT {_num(3)} AS dow, {_num(11)} AS c, {_num(10)} AS arr FROM usable)
WHERE dow IN (1, 2, 3, 4, 5, 6, 7) GROUP BY 1"""

CANCELLATION_RATE_BY_AIRPORT = PRELUDE + f"""
SELECT origin, count(*) AS flights, count(*) FILTER (WHERE c = 1) AS cancelled,
       count(*) FILTER (WHERE c = 1) / count(*) AS cancel_rate
FROM (SELECT origin, {_num(11)} AS c FROM usable) WHERE c IN (0, 1) GROUP BY origin"""

ON_TIME_PERFORMANCE_BY_CARRIER = PRELUDE + f"""
SELECT carrier, count(*) AS completed, count(*) FILTER (WHERE arr <= 15) AS on_time,
       count(*) FILTER (WHERE arr <= 15) / count(*) AS on_time_share
FROM (SELECT {_f(4)} AS carrier, {_num(11)} AS c, {_num(10)} AS arr FROM usable)
WHERE c = 0 AND arr IS NOT NULL GROUP BY carrier"""

ROUTE_DELAY_REPORT = PRELUDE + f"""
SELECT origin, dest, count(*) AS completed, avg(arr) AS avg_arr_delay, max(arr) AS max_arr_delay
FROM (SELECT origin, dest, {_num(11)} AS c, {_num(10)} AS arr FROM usable)
WHERE c = 0 AND arr IS NOT NULL GROUP BY origin, dest"""

HOURLY_DEPARTURES_BY_AIRPORT = PRELUDE + f"""
SELECT flight_date, CAST((t // 100) % 24 AS INT) AS hour, origin, count(*) AS departures FROM (
  SELECT {_date(1)} AS flight_date, origin,
         CASE WHEN regexp_full_match({_f(2)}, '[0-9]{{1,4}}') THEN CAST({_f(2)} AS INT) END AS t
  FROM usable)
WHERE flight_date IS NOT NULL AND t IS NOT NULL AND t <= 2400 AND t % 100 < 60
GROUP BY 1, 2, 3"""

BUSIEST_AIRPORT_PER_DAY = PRELUDE + f"""
SELECT flight_date, airport_code, flight_count FROM (
  SELECT flight_date, airport_code, count(*) AS flight_count,
         row_number() OVER (PARTITION BY flight_date ORDER BY count(*) DESC, airport_code) AS rn
  FROM (SELECT {_date(1)} AS flight_date, origin AS airport_code FROM usable
        UNION ALL SELECT {_date(1)}, dest FROM usable)
  WHERE flight_date IS NOT NULL GROUP BY flight_date, airport_code) WHERE rn = 1"""

FIELD_CONSISTENCY_REPORT = PRELUDE + f"""
SELECT topic, count(*) AS valid,
       count(*) FILTER (WHERE d IS NULL) AS bad_date,
       count(*) FILTER (WHERE d IS NOT NULL AND (y IS NULL OR y <> year(d))) AS year_mismatch,
       count(*) FILTER (WHERE d IS NOT NULL AND (w IS NULL OR w <> isodow(d))) AS weekday_mismatch,
       count(*) FILTER (WHERE c IS NULL OR c NOT IN (0, 1)) AS bad_cancel_flag
FROM (SELECT topic, {_date(1)} AS d, {_num(0)} AS y, {_num(3)} AS w, {_num(11)} AS c FROM usable)
GROUP BY topic"""

LATE_FLIGHT_RECORDS = PRELUDE + f"""
SELECT * FROM (
  SELECT topic, "partition", "offset", {_date(1)} AS flight_date, {_utc_day()} AS message_date,
         CAST(datediff('day', {_date(1)}, {_utc_day()}) AS INT) AS lateness_days
  FROM usable WHERE {_date(1)} IS NOT NULL)
WHERE lateness_days > 1 OR lateness_days < 0"""

DELAY_ALERTS = PRELUDE + f"""
SELECT topic, "partition", "offset", {_f(1)} AS flight_date, {_f(4)} AS carrier, {_f(5)} AS flight_num,
       origin, dest, {_num(8)} AS dep_delay
FROM usable WHERE {_num(8)} >= 60"""

AIRPORT_DELAY_ANOMALIES = PRELUDE + f"""
, days AS (
  SELECT origin, flight_date, count(*) AS departures, avg(dep) AS mean_dep_delay FROM (
    SELECT origin, {_date(1)} AS flight_date, {_num(8)} AS dep FROM usable)
  WHERE flight_date IS NOT NULL AND dep IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 20
), stats AS (
  SELECT *, avg(mean_dep_delay) OVER (PARTITION BY origin) AS mu,
         stddev_pop(mean_dep_delay) OVER (PARTITION BY origin) AS sigma FROM days
)
SELECT origin, flight_date, departures, mean_dep_delay, (mean_dep_delay - mu) / sigma AS score
FROM stats WHERE sigma > 0 AND (mean_dep_delay - mu) / sigma > 3"""

DEDUPE_MESSAGES = PRELUDE + 'SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM msgs'

SPLIT_FIELDS = PRELUDE + """
SELECT topic, "partition", "offset", CAST(coalesce(len(fields), 0) AS INT) AS n_fields, fields FROM split_msgs"""

QUARANTINE_MALFORMED_MESSAGES = PRELUDE + """
SELECT topic, "partition", "offset",
       CASE WHEN value IS NULL THEN 'null_value' ELSE 'too_few_fields' END AS reason,
       CAST(coalesce(len(fields), 0) AS INT) AS n_fields, line
FROM split_msgs WHERE value IS NULL OR len(fields) < 8"""

DEDUPE_FLIGHT_RECORDS = PRELUDE + """
SELECT flight_date, carrier, flight_num, origin, dest, line, topic, "partition", "offset", "timestamp" FROM (
  SELECT fields[2] AS flight_date, fields[5] AS carrier, fields[6] AS flight_num, origin, dest, line,
         topic, "partition", "offset", "timestamp",
         row_number() OVER (PARTITION BY fields[2], fields[5], fields[6], origin
                            ORDER BY "timestamp" DESC, topic DESC, "partition" DESC, "offset" DESC) AS rn
  FROM usable) WHERE rn = 1"""

OFFSET_GAP_REPORT = PRELUDE + """
SELECT topic, "partition", count(*) AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM msgs GROUP BY topic, "partition\""""

REPLAY_TOPICS_IN_TIME_ORDER = PRELUDE + """
SELECT row_number() OVER feed AS seq, topic, "partition", "offset", value,
       coalesce(epoch_us("timestamp") - lag(epoch_us("timestamp")) OVER feed, 0) AS wait_us
FROM msgs WINDOW feed AS (ORDER BY "timestamp", topic, "partition", "offset")"""

TOPIC_THROUGHPUT_PER_MINUTE = PRELUDE + f"""
SELECT topic, {_bucket(60)} AS minute_start, count(*) AS messages,
       CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS bytes,
       count(*) FILTER (WHERE value IS NULL) AS null_values
FROM msgs GROUP BY 1, 2"""

OUT_OF_ORDER_TIMESTAMPS = PRELUDE + """
SELECT topic, "partition", count(*) AS messages, count(*) FILTER (WHERE "timestamp" < prev) AS regressions,
       coalesce(max(epoch_us(prev) - epoch_us("timestamp")) FILTER (WHERE "timestamp" < prev) / 1e6, 0.0)
         AS max_regression_s
FROM (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM msgs)
GROUP BY topic, "partition\""""

INTERVAL_COUNTS = PRELUDE + f"""
SELECT {_bucket(20)} AS interval_start, airport_code, count(*) AS flight_count FROM endpoints GROUP BY 1, 2"""

DISTINCT_AIRPORTS_PER_INTERVAL = PRELUDE + f"""
SELECT {_bucket(20)} AS interval_start, count(DISTINCT (topic, "partition", "offset")) AS messages,
       count(DISTINCT airport_code) AS airports
FROM (SELECT m.*, e.airport_code FROM split_msgs m
      LEFT JOIN (SELECT topic, "partition", "offset", unnest([origin, dest]) AS airport_code FROM usable) e
      USING (topic, "partition", "offset"))
GROUP BY 1"""

CHANGED_TOTALS_PER_INTERVAL = PRELUDE + f"""
SELECT interval_start, airport_code,
       sum(n) OVER (PARTITION BY airport_code ORDER BY interval_start) AS running_total
FROM (SELECT {_bucket(20)} AS interval_start, airport_code, count(*) AS n FROM endpoints GROUP BY 1, 2)"""

SLIDING_WINDOW_AIRPORT_COUNTS = PRELUDE + f"""
SELECT ws AS window_start, ws + INTERVAL 1 HOUR AS window_end, airport_code, count(*) AS flight_count
FROM (SELECT airport_code, {_bucket(900)} - INTERVAL (k * 15) MINUTE AS ws
      FROM endpoints, range(4) r(k))
GROUP BY 1, 2, 3"""

DAILY_AIRPORT_RANK = PRELUDE + f"""
, days AS (SELECT DISTINCT {_utc_day()} AS day FROM msgs),
daily AS (SELECT {_utc_day()} AS day, airport_code, count(*) AS n FROM endpoints GROUP BY 1, 2),
running AS (
  SELECT d.day, a.airport_code, sum(x.n) AS running_total
  FROM days d JOIN (SELECT DISTINCT airport_code FROM daily) a ON TRUE
  JOIN daily x ON x.airport_code = a.airport_code AND x.day <= d.day
  GROUP BY 1, 2)
SELECT day, airport_code, running_total,
       CAST(row_number() OVER (PARTITION BY day ORDER BY running_total DESC, airport_code) AS INT) AS rank
FROM running"""

RUNNING_TOP10_PER_INTERVAL = PRELUDE + f"""
, ticks AS (SELECT DISTINCT {_bucket(20)} AS interval_start FROM msgs),
ic AS (SELECT {_bucket(20)} AS interval_start, airport_code, count(*) AS n FROM endpoints GROUP BY 1, 2),
running AS (
  SELECT t.interval_start, c.airport_code, sum(c.n) AS running_total
  FROM ticks t JOIN ic c ON c.interval_start <= t.interval_start GROUP BY 1, 2)
SELECT interval_start, CAST(rank AS INT) AS rank, airport_code, running_total FROM (
  SELECT *, row_number() OVER (PARTITION BY interval_start ORDER BY running_total DESC, airport_code) AS rank
  FROM running) WHERE rank <= 10"""

_STORED = "SELECT airportcode, flightcount FROM airport_serving"

STALE_SERVING_KEYS = PRELUDE + f"""
SELECT airportcode, flightcount FROM ({_STORED}) s
WHERE NOT EXISTS (SELECT 1 FROM endpoints e WHERE e.airport_code = s.airportcode)"""

SERVING_TABLE_DIFF = PRELUDE + f"""
SELECT coalesce(s.airportcode, t.airport_code) AS airport_code, s.flightcount AS stored,
       t.flight_count AS computed,
       CASE WHEN s.airportcode IS NULL THEN 'new' WHEN t.airport_code IS NULL THEN 'stale'
            WHEN s.flightcount = t.flight_count THEN 'same' ELSE 'changed' END AS status
FROM ({_STORED}) s FULL OUTER JOIN totals t ON s.airportcode = t.airport_code"""

# The serving table after every airport total of the stream is upserted.
SERVING_AFTER_COUNTS = PRELUDE + f"""
SELECT airport_code AS airportcode, CAST(flight_count AS DOUBLE) AS flightcount FROM totals
UNION ALL
SELECT airportcode, flightcount FROM ({_STORED}) s
WHERE NOT EXISTS (SELECT 1 FROM totals t WHERE t.airport_code = s.airportcode)"""

SERVING_TABLE_HISTORY = PRELUDE + f"""
, versions AS (
  SELECT {_bucket(86400)} AS interval_start, row_number() OVER (ORDER BY interval_start) AS version FROM msgs GROUP BY 1
), counted AS (
  SELECT airport_code, version, count(*) AS n FROM endpoints JOIN versions ON {_bucket(86400)} = interval_start GROUP BY ALL
), snapshots AS (
  SELECT 0 AS version, NULL AS interval_start, airportcode, flightcount FROM ({_STORED})
  UNION ALL
  SELECT version, interval_start, airportcode, coalesce(total, flightcount) FROM (
    SELECT v.version, v.interval_start, c.airportcode, s.flightcount,
           (SELECT CAST(sum(n) AS DOUBLE) FROM counted WHERE airport_code = c.airportcode AND version <= v.version) AS total,
           s.airportcode IS NOT NULL AS was_stored
    FROM versions v CROSS JOIN (SELECT airport_code AS airportcode FROM totals UNION SELECT airportcode FROM ({_STORED})) c
    LEFT JOIN ({_STORED}) s USING (airportcode)) WHERE was_stored OR total IS NOT NULL)
SELECT s.version, s.interval_start, s.airportcode, s.flightcount,
       CASE WHEN s.version = 0 THEN NULL WHEN p.version IS NULL THEN 'inserted'
            WHEN s.flightcount IS DISTINCT FROM p.flightcount THEN 'changed' ELSE 'same' END AS change
FROM snapshots s LEFT JOIN snapshots p ON p.version = s.version - 1 AND p.airportcode = s.airportcode"""


def _clean(code: str) -> str:
    edge = r'[\s\x0B\x{85}\p{Z}"]'
    bare = f"regexp_replace({code}, '^{edge}+|{edge}+$', '', 'g')"
    return f"CASE WHEN regexp_full_match({bare}, '[A-Za-z]{{3}}') THEN upper({bare}) END"


CLEAN_SERVING_TABLE = PRELUDE + f"""
SELECT airportcode, coalesce(CAST(sum(n) AS DOUBLE), sum(flightcount)) AS flightcount FROM (
  SELECT {_clean('airport_code')} AS airportcode, flight_count AS n, NULL AS flightcount FROM totals
  UNION ALL
  SELECT {_clean('airportcode')}, NULL, flightcount FROM ({_STORED}))
WHERE airportcode IS NOT NULL GROUP BY airportcode"""

PUBLISH_MISSING_LINES = """
SELECT DISTINCT file_name, line_number, line FROM flight_files
WHERE encode(line) NOT IN (SELECT value FROM flight_messages WHERE value IS NOT NULL)"""

_FILE_LINES = f"""
WITH lines AS (SELECT DISTINCT ON (file_name, line_number) file_name, line_number, line FROM flight_files),
split_msgs AS (SELECT file_name, line_number, line, {_SPLIT} AS fields FROM lines),
usable AS (SELECT *, fields[7] AS origin, fields[8] AS dest FROM split_msgs WHERE len(fields) >= 8),
endpoints AS (SELECT file_name, origin AS airport_code FROM usable UNION ALL SELECT file_name, dest FROM usable)
"""

PER_FILE_AIRPORT_COUNTS = _FILE_LINES + """
SELECT file_name, airport_code, count(*) AS flight_count FROM endpoints GROUP BY 1, 2"""

FILE_STREAM_RUNNING_TOTALS = _FILE_LINES + """
SELECT file_name, airport_code, sum(n) OVER (PARTITION BY airport_code ORDER BY file_name) AS running_total
FROM (SELECT file_name, airport_code, count(*) AS n FROM endpoints GROUP BY 1, 2)"""

BACKFILL_SERVING_FROM_FILES = _FILE_LINES + f"""
, totals AS (SELECT airport_code, count(*) AS flight_count FROM endpoints GROUP BY 1)
SELECT airport_code AS airportcode, CAST(flight_count AS DOUBLE) AS flightcount FROM totals
UNION ALL
SELECT airportcode, flightcount FROM ({_STORED}) s
WHERE NOT EXISTS (SELECT 1 FROM totals t WHERE t.airport_code = s.airportcode)"""

PUBLISH_FLIGHT_FILES = "SELECT 'flights_in' AS topic, line FROM flight_files"

AIRPORT_POPULARITY = SERVING_AFTER_COUNTS
RESUME_AIRPORT_POPULARITY = SERVING_AFTER_COUNTS
AIRPORT_TRAFFIC_MONITOR = AIRPORT_TOTALS


def _typed(prefix: str) -> str:
    return f"""
SELECT {prefix}
       CASE WHEN {_num(0)} = floor({_num(0)}) THEN CAST({_num(0)} AS INT) END AS year,
       {_date(1)} AS flight_date, {_f(2)} AS dep_time,
       CASE WHEN {_num(3)} = floor({_num(3)}) THEN CAST({_num(3)} AS INT) END AS day_of_week,
       {_f(4)} AS carrier, {_f(5)} AS flight_num, origin, dest, {_num(8)} AS dep_delay, {_f(9)} AS arr_time,
       {_num(10)} AS arr_delay,
       CASE WHEN {_num(11)} = 1 THEN TRUE WHEN {_num(11)} = 0 THEN FALSE END AS cancelled
FROM usable"""


PARSE_FLIGHTS = _FILE_LINES + _typed("file_name, line_number,")

INGEST_FLIGHT_RECORDS = PRELUDE + _typed('topic, "partition", "offset",')

REPUBLISH_CLEAN_LINES = PRELUDE + """
SELECT concat_ws('-', fields[5], fields[6], fields[2]) AS key, line FROM usable"""

TEXT_SNAPSHOT = PRELUDE + f"""
SELECT airport_code || ', ' || CAST(count(*) AS VARCHAR) AS line FROM endpoints
WHERE {_bucket(20)} = (SELECT max({_bucket(20)}) FROM usable)
GROUP BY airport_code"""

TEXT_SNAPSHOT_SUBDIR = PRELUDE + """
SELECT 'origin' AS subdir, origin || ', ' || CAST(count(*) AS VARCHAR) AS line FROM usable GROUP BY origin
UNION ALL
SELECT 'dest', dest || ', ' || CAST(count(*) AS VARCHAR) FROM usable GROUP BY dest"""

UPSERT_DAILY_AIRPORT_TRAFFIC = PRELUDE + f"""
SELECT flight_date, airport_code, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(count(*) AS BIGINT) AS total
FROM (SELECT {_date(1)} AS flight_date, origin AS airport_code, 1 AS dep, 0 AS arr FROM usable
      UNION ALL SELECT {_date(1)}, dest, 0, 1 FROM usable)
WHERE flight_date IS NOT NULL GROUP BY 1, 2"""

CONSUMER_RUN_INTAKE = PRELUDE + """
, runs AS (
  SELECT *, lag(stopped_at) OVER w AS prev_stop, lag(run_id) OVER w IS NOT NULL AS resumed
  FROM consumer_runs WINDOW w AS (PARTITION BY checkpoint ORDER BY started_at, run_id)
), run_topics AS (
  SELECT DISTINCT run_id, resumed, prev_stop, from_start, started_at, stopped_at, unnest(string_split(topics, ',')) AS topic
  FROM runs
), read AS (
  SELECT r.run_id, m.topic, m."partition", m."offset", m.fields
  FROM run_topics r JOIN split_msgs m ON m.topic = r.topic
  WHERE NOT (r.resumed AND r.prev_stop IS NULL)
    AND (CASE WHEN r.resumed THEN m."timestamp" >= r.prev_stop
              WHEN r.from_start IN ('Y', 'y') THEN TRUE
              ELSE m."timestamp" >= r.started_at END)
    AND (r.stopped_at IS NULL OR m."timestamp" < r.stopped_at)
)
SELECT c.run_id,
       CAST(count(DISTINCT (x.topic, x."partition", x."offset")) FILTER (WHERE x.topic IS NOT NULL) AS BIGINT)
         AS messages,
       CAST(count(DISTINCT (x.topic, x."partition", x."offset")) FILTER (WHERE len(x.fields) >= 8) AS BIGINT)
         AS valid_messages,
       CAST(count(DISTINCT x.code) AS BIGINT) AS airports
FROM consumer_runs c LEFT JOIN (
  SELECT run_id, topic, "partition", "offset", fields,
         CASE WHEN len(fields) >= 8 THEN unnest([fields[7], fields[8]]) END AS code FROM read) x
  ON x.run_id = c.run_id
GROUP BY c.run_id"""


# The steps of the ranking job, one statement each.
MESSAGE_VALUES = PRELUDE + 'SELECT topic, "partition", "offset", line FROM decoded'
TOPIC_SOURCE = MESSAGE_VALUES
FIELD_KEY = PRELUDE + 'SELECT topic, "partition", "offset", fields[7] AS airport_code, 1 AS weight FROM usable'
EXPLODE_ENDPOINTS = PRELUDE + 'SELECT topic, "partition", "offset", airport_code FROM endpoints'
UNION_ENDPOINTS = EXPLODE_ENDPOINTS
RESULT_RECORDS = PRELUDE + """
SELECT airport_code AS airportcode, CAST(flight_count AS DOUBLE) AS flightcount FROM totals"""
CONSOLE_PREVIEW = PRELUDE + """
SELECT airport_code, flight_count FROM totals ORDER BY flight_count DESC, airport_code LIMIT 10"""

# Messages from the first offset stamped at or after a moment, per topic partition.
_TAIL = """(SELECT topic, "partition", min("offset") AS first_offset FROM msgs
  WHERE "timestamp" >= TIMESTAMPTZ '{}' GROUP BY 1, 2)"""

START_POSITION = PRELUDE + f"""
SELECT 'earliest' AS start_mode, airport_code, flight_count FROM totals
UNION ALL
SELECT 'latest', airport_code, count(*) FROM endpoints e JOIN {_TAIL.format('2026-03-16 00:00:00+00')} t
  ON e.topic = t.topic AND e."partition" = t."partition" AND e."offset" >= t.first_offset
GROUP BY airport_code"""

GROUP_SUBSCRIPTION = PRELUDE + " UNION ALL ".join(
    f"""
SELECT TIMESTAMPTZ '{at}' AS launched_at, m.topic, m."partition", min(m."offset") AS first_offset,
       max(m."offset") AS last_offset, count(*) AS messages
FROM msgs m JOIN {_TAIL.format(at)} t
  ON m.topic = t.topic AND m."partition" = t."partition" AND m."offset" >= t.first_offset
GROUP BY 2, 3"""
    for at in ("2026-03-09 00:00:00+00", "2026-03-16 00:00:00+00")
)


def _clock(i: int) -> str:
    """Minute of the day of an HHmm field; 2400 is midnight."""
    t = f"CAST({_f(i)} AS INT)"
    return (
        f"(CASE WHEN regexp_full_match({_f(i)}, '[0-9]{{1,4}}') THEN "
        f"CASE WHEN {t} <= 2400 AND {t} % 100 < 60 THEN ({t} // 100 * 60 + {t} % 100) % 1440 END END)"
    )


# Flights once per message value; the minutes since 1970 when each left and
# landed: the first after the earliest possible moment that show the clock times.
TIMED = PRELUDE + f"""
, listed AS (
  SELECT DISTINCT ON (value) fields[5] AS carrier, origin, dest, {_num(8)} AS dep_delay, {_num(10)} AS arr_delay,
         {_num(11)} AS cancelled, {_clock(2)} AS off, {_clock(9)} AS down,
         CAST(ceil(date_diff('day', DATE '1970-01-01', {_date(1)}) * 1440 + {_num(8)}) AS BIGINT) AS earliest
  FROM usable
), departed AS (
  SELECT *, earliest + ((off - earliest) % 1440 + 1440) % 1440 AS leaves FROM listed WHERE off IS NOT NULL AND earliest IS NOT NULL
), flown AS (
  SELECT *, leaves + 1 + ((down - leaves - 1) % 1440 + 1440) % 1440 AS lands FROM departed
  WHERE cancelled = 0 AND down IS NOT NULL
)
"""

DELAY_INCIDENTS = TIMED + """
SELECT origin, to_timestamp(min(leaves) * 60) AS started_at, to_timestamp(max(leaves) * 60) AS ended_at,
       count(*) AS flights, max(dep_delay) AS max_dep_delay
FROM (SELECT *, count(*) FILTER (WHERE first) OVER (PARTITION BY origin ORDER BY leaves, n) AS incident
      FROM (SELECT *, row_number() OVER w AS n, coalesce(leaves - lag(leaves) OVER w > 60, true) AS first
            FROM departed WHERE dep_delay >= 60 WINDOW w AS (PARTITION BY origin ORDER BY leaves, dep_delay, dest, carrier)))
GROUP BY origin, incident"""

# The number in the air only rises when a flight leaves or a day begins.
PEAK_AIRCRAFT_BY_CARRIER = TIMED + """
, moments AS (
  SELECT DISTINCT carrier, leaves AS moment FROM flown
  UNION SELECT DISTINCT carrier, lands // 1440 * 1440 FROM flown WHERE lands // 1440 > leaves // 1440 AND lands % 1440 > 0
), counted AS (
  SELECT m.carrier, m.moment, count(*) AS n FROM moments m
  JOIN flown f ON f.carrier = m.carrier AND f.leaves <= m.moment AND f.lands > m.moment GROUP BY 1, 2
)
SELECT carrier, DATE '1970-01-01' + CAST(moment // 1440 AS INT) AS day, n AS peak, to_timestamp(moment * 60) AS peak_at
FROM counted QUALIFY row_number() OVER (PARTITION BY carrier, moment // 1440 ORDER BY n DESC, moment) = 1"""

DELAY_KNOCK_ON = TIMED + """
, complete AS (SELECT * FROM flown WHERE arr_delay IS NOT NULL)
, arrivals AS (SELECT dest AS airport_code, lands // 60 AS hour, avg(arr_delay) AS late FROM complete GROUP BY 1, 2)
, departures AS (SELECT origin AS airport_code, leaves // 60 AS hour, avg(dep_delay) AS late FROM complete GROUP BY 1, 2)
SELECT a.airport_code, count(*) AS hours, corr(a.late, d.late) AS correlation
FROM arrivals a JOIN departures d ON a.airport_code = d.airport_code AND d.hour = a.hour + 1
GROUP BY 1 HAVING count(*) >= 24 AND min(a.late) < max(a.late) AND min(d.late) < max(d.late)"""

PUNCTUAL_DESTINATIONS_BY_ORIGIN = PRELUDE + f"""
SELECT origin, CAST(row_number() OVER (PARTITION BY origin ORDER BY mean_dep_delay, dest) AS INT) AS position,
       dest, mean_dep_delay, departures
FROM (SELECT origin, dest, avg(delay) AS mean_dep_delay, count(*) AS departures
      FROM (SELECT origin, dest, {_num(8)} AS delay FROM usable) WHERE delay IS NOT NULL
      GROUP BY 1, 2 HAVING count(*) >= 20)
QUALIFY position <= 10"""
