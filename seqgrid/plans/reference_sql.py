"""Reference SQL for the jobs whose result plain SQL can state.

Each constant is DuckDB SQL over the raw tables registered as views under
their own names; tests run it next to the job and compare the two results.
The SQL is written independently of the Spark plans (plain windows and
aggregates, exact HUGEINT arithmetic), so it checks the plans rather than
restating them.
"""

# Tokens are split at runs of ASCII whitespace (space, TAB, LF, VT, FF, CR).
_TOKENS = r"list_filter(regexp_split_to_array({col}, '[ \t\n\x0B\x0C\r]+'), lambda x: x <> '')"
# A token is an integer when it is an optional sign and ASCII digits that fit 64 bits.
_INT = r"(CASE WHEN regexp_full_match({tok}, '[+-]?[0-9]+') THEN TRY_CAST({tok} AS BIGINT) END)"


def _int(tok: str) -> str:
    return _INT.format(tok=tok)


ARRAY_VALUES_CTE = f"""
subs AS (SELECT DISTINCT ON (sub_id) sub_id, program, submitted_at, body FROM array_submissions),
tok AS (SELECT sub_id, program, body, {_TOKENS.format(col='body')} AS t FROM subs),
hdr AS (SELECT sub_id, program, t, {_int('t[1]')} AS n FROM tok WHERE body IS NOT NULL AND len(t) > 0),
acc AS (SELECT * FROM hdr WHERE n BETWEEN 1 AND 2147483647),
pos AS (SELECT sub_id, program, t, unnest(range(n)) AS pos FROM acc),
vals AS (SELECT sub_id, program, pos::BIGINT AS pos, {_int('t[pos + 2]')} AS value FROM pos)
"""

ARRAY_INGEST_SQL = f"WITH {ARRAY_VALUES_CTE} SELECT sub_id, program, pos, value FROM vals"

ARRAY_STATS_REPORT_SQL = f"""
WITH {ARRAY_VALUES_CTE},
v AS (SELECT sub_id, value FROM vals WHERE program = 'stats' AND value IS NOT NULL),
r AS (SELECT sub_id, value, row_number() OVER (PARTITION BY sub_id ORDER BY value) AS rn,
             count(*) OVER (PARTITION BY sub_id) AS cnt FROM v),
med AS (SELECT sub_id, (sum(value::HUGEINT)::DOUBLE) / count(*) AS median FROM r
        WHERE rn IN ((cnt + 1) // 2, (cnt + 2) // 2) GROUP BY sub_id)
SELECT v.sub_id, count(*)::BIGINT AS n, sum(value::HUGEINT)::DOUBLE / count(*) AS mean,
       any_value(med.median) AS median, stddev_samp(value::DOUBLE) AS stddev
FROM v JOIN med USING (sub_id) GROUP BY v.sub_id
"""

ARRAY_FREQUENCY_REPORT_SQL = f"""
WITH {ARRAY_VALUES_CTE}
SELECT sub_id, value, count(*)::BIGINT AS n, min(pos)::BIGINT AS first_pos
FROM vals WHERE program = 'frequency' AND value IS NOT NULL GROUP BY sub_id, value
"""

ARRAY_REVERSE_EXPORT_SQL = f"""
WITH {ARRAY_VALUES_CTE}
SELECT sub_id, count(*)::BIGINT AS n,
       string_agg(coalesce(value::VARCHAR, 'NULL'), ' ' ORDER BY pos DESC) AS line
FROM vals WHERE program = 'reverse' GROUP BY sub_id
"""

ARRAY_DUPLICATE_REPORT_SQL = f"""
WITH {ARRAY_VALUES_CTE}
SELECT sub_id, pos, value, (count(*) OVER (PARTITION BY sub_id, value) - 1)::BIGINT AS duplicates
FROM vals WHERE program = 'duplicates' AND value IS NOT NULL
"""

ARRAY_PARITY_EXPORT_SQL = f"""
WITH {ARRAY_VALUES_CTE},
p AS (SELECT sub_id, pos, value, CASE WHEN value % 2 = 0 THEN 'even' ELSE 'odd' END AS parity
      FROM vals WHERE program = 'parity' AND value IS NOT NULL)
SELECT sub_id, parity, (count(*) OVER (PARTITION BY sub_id, parity))::BIGINT AS n,
       (row_number() OVER (PARTITION BY sub_id, parity ORDER BY pos DESC) - 1)::BIGINT AS out_pos, value
FROM p
"""

SORT_VALUES_SQL = f"""
WITH {ARRAY_VALUES_CTE}
SELECT sub_id, (row_number() OVER (PARTITION BY sub_id ORDER BY value) - 1)::BIGINT AS out_pos, value
FROM vals WHERE value IS NOT NULL
"""

# Terms are built in HUGEINT; a double guard keeps each product far from the
# HUGEINT limit and the exact range test then decides whether it fits 64 bits.
_FITS = "BETWEEN -9223372036854775808 AND 9223372036854775807"
POWER_SUMS_SQL = f"""
WITH {ARRAY_VALUES_CTE},
v AS (SELECT sub_id, value::HUGEINT AS v1 FROM vals WHERE value IS NOT NULL),
t2 AS (SELECT sub_id, v1, CASE WHEN abs(v1::DOUBLE * v1::DOUBLE) < 1e20 AND v1 * v1 {_FITS} THEN v1 * v1 END AS v2 FROM v),
t3 AS (SELECT *, CASE WHEN v2 IS NOT NULL AND abs(v2::DOUBLE * v1::DOUBLE) < 1e20 AND v2 * v1 {_FITS}
                      THEN v2 * v1 END AS v3 FROM t2),
t4 AS (SELECT *, CASE WHEN v3 IS NOT NULL AND abs(v3::DOUBLE * v1::DOUBLE) < 1e20 AND v3 * v1 {_FITS}
                      THEN v3 * v1 END AS v4 FROM t3),
terms AS (SELECT sub_id, unnest([1, 2, 3, 4]) AS p, unnest([v1, v2, v3, v4]) AS term FROM t4),
s AS (SELECT sub_id, p, count(*) AS n, count(term) AS c, sum(term) AS total FROM terms GROUP BY sub_id, p)
SELECT sub_id, p::INTEGER AS p, n::BIGINT AS n,
       CASE WHEN c = n AND total {_FITS} THEN total::BIGINT END AS total
FROM s
"""

_GROUP_STATS = """
r AS (SELECT g, value, row_number() OVER (PARTITION BY g ORDER BY value) AS rn,
             count(*) OVER (PARTITION BY g) AS cnt FROM v),
med AS (SELECT g, (sum(value::HUGEINT)::DOUBLE) / count(*) AS median FROM r
        WHERE rn IN ((cnt + 1) // 2, (cnt + 2) // 2) GROUP BY g)
"""

VALUE_STATS_BY_PROGRAM_SQL = f"""
WITH {ARRAY_VALUES_CTE},
v AS (SELECT program AS g, sub_id, value FROM vals WHERE value IS NOT NULL),
{_GROUP_STATS}
SELECT v.g AS program, count(DISTINCT sub_id)::BIGINT AS submissions, count(*)::BIGINT AS n,
       sum(value::HUGEINT)::DOUBLE / count(*) AS mean, any_value(med.median) AS median,
       stddev_samp(value::DOUBLE) AS stddev, min(value) AS min, max(value) AS max
FROM v JOIN med USING (g) GROUP BY v.g
"""

GLOBAL_MEDIAN_SQL = f"""
WITH {ARRAY_VALUES_CTE},
v AS (SELECT 0 AS g, value FROM vals WHERE value IS NOT NULL),
{_GROUP_STATS}
SELECT count(*)::BIGINT AS n, sum(value::HUGEINT)::DOUBLE / count(*) AS mean,
       any_value(med.median) AS median, stddev_samp(value::DOUBLE) AS stddev
FROM v JOIN med USING (g) GROUP BY v.g
"""

VALUE_COUNTS_GLOBAL_SQL = f"""
WITH {ARRAY_VALUES_CTE}
SELECT value, count(*)::BIGINT AS n, count(DISTINCT sub_id)::BIGINT AS submissions, min(sub_id) AS first_sub_id
FROM vals WHERE value IS NOT NULL GROUP BY value
"""

GLOBAL_DUPLICATE_COUNTS_SQL = f"""
WITH {ARRAY_VALUES_CTE}
SELECT sub_id, pos, value, (count(*) OVER (PARTITION BY value) - 1)::BIGINT AS others
FROM vals WHERE value IS NOT NULL
"""

GLOBAL_VALUE_RANKS_SQL = f"""
WITH {ARRAY_VALUES_CTE}
SELECT sub_id, pos, value, (row_number() OVER (ORDER BY value, sub_id, pos) - 1)::BIGINT AS out_pos,
       rank() OVER (ORDER BY value)::BIGINT AS rank
FROM vals WHERE value IS NOT NULL
"""

SEQUENCE_LENGTH_HISTOGRAM_SQL = f"""
WITH {ARRAY_VALUES_CTE},
per AS (SELECT program, sub_id, count(*) AS length, count(*) - count(value) AS nulls FROM vals GROUP BY ALL),
rej AS (SELECT program, count(*) AS c FROM subs WHERE sub_id NOT IN (SELECT sub_id FROM acc) GROUP BY program)
SELECT program, length::BIGINT AS length, count(*)::BIGINT AS submissions, sum(nulls)::BIGINT AS null_values
FROM per GROUP BY program, length
UNION ALL
SELECT program, NULL::BIGINT, c::BIGINT, 0::BIGINT FROM rej
"""

SUBMISSION_RESUBMITS_SQL = f"""
WITH {ARRAY_VALUES_CTE},
lines AS (SELECT sub_id, program, count(*) AS length,
                 string_agg(coalesce(value::VARCHAR, 'NULL'), ' ' ORDER BY pos) AS line FROM vals GROUP BY ALL),
k AS (SELECT lines.*, subs.submitted_at FROM lines JOIN subs USING (sub_id))
SELECT min(sub_id) AS first_sub_id, program, length::BIGINT AS length, count(*)::BIGINT AS copies,
       min(submitted_at) AS first_at, max(submitted_at) AS last_at
FROM k GROUP BY program, length, line HAVING count(*) >= 2
"""

MATRIX_CELLS_CTE = f"""
subs AS (SELECT DISTINCT ON (sub_id) sub_id, body FROM matrix_submissions),
tok AS (SELECT sub_id, body, {_TOKENS.format(col='body')} AS t FROM subs),
hdr AS (SELECT sub_id, t, {_int('t[1]')} AS r, {_int('t[2]')} AS c FROM tok WHERE body IS NOT NULL AND len(t) > 0),
acc AS (SELECT * FROM hdr WHERE r BETWEEN 1 AND 2147483647 AND c BETWEEN 1 AND 2147483647),
k AS (SELECT sub_id, t, r, c, unnest(range(r * c)) AS k FROM acc),
cells AS (SELECT sub_id, (k // c)::BIGINT AS row_idx, (k % c)::BIGINT AS col_idx, r AS rows_n, c AS cols_n,
                 {_int('t[k + 3]')} AS value FROM k)
"""

MATRIX_INGEST_SQL = f"WITH {MATRIX_CELLS_CTE} SELECT * FROM cells"

MATRIX_TRANSPOSE_EXPORT_SQL = f"""
WITH {MATRIX_CELLS_CTE}
SELECT sub_id, col_idx AS row_idx, cols_n AS rows_n, rows_n AS cols_n,
       string_agg(coalesce(value::VARCHAR, 'NULL'), ' ' ORDER BY row_idx) AS line
FROM cells GROUP BY sub_id, col_idx, rows_n, cols_n
"""

MATRIX_SHAPE_PROFILE_SQL = f"""
WITH {MATRIX_CELLS_CTE},
m AS (SELECT sub_id, rows_n, cols_n, count(*) - count(value) AS nulls FROM cells GROUP BY ALL)
SELECT rows_n, cols_n, count(*)::BIGINT AS matrices, sum(rows_n * cols_n)::BIGINT AS cells,
       sum(nulls)::BIGINT AS null_cells
FROM m GROUP BY rows_n, cols_n
"""

NUMBER_VALUES_CTE = f"""
tok AS (SELECT entry_id, program, raw, {_TOKENS.format(col='raw')} AS t FROM number_entries),
p AS (SELECT entry_id, program, raw, t, {_int('t[1]')} AS a, {_int('t[2]')} AS b FROM tok),
parsed AS (SELECT entry_id, program,
                  (raw IS NOT NULL AND a IS NOT NULL AND (program <> 'power' OR b IS NOT NULL)) AS ok, a, b FROM p),
nums AS (SELECT entry_id, program, ok, CASE WHEN ok THEN a END AS value,
                CASE WHEN ok AND program = 'power' THEN b END AS exponent FROM parsed)
"""

NUMBER_INGEST_SQL = f"WITH {NUMBER_VALUES_CTE} SELECT * FROM nums"

# Binary digits without leading zeros; the digits of zero are '0' and negatives have none.
_BINARY = "CASE WHEN value > 0 THEN ltrim(bin(value), '0') WHEN value = 0 THEN '0' ELSE '' END"
# Decimal digit sum of a positive value, 0 otherwise.
_DIGIT_SUM = ("CASE WHEN value > 0 THEN list_sum(list_transform(string_split(value::VARCHAR, ''), "
              "lambda d: d::INTEGER))::INTEGER ELSE 0 END")
_PERFECT = ("value IN (6, 28, 496, 8128, 33550336, 8589869056, 137438691328, 2305843008139952128)")
_STRONG = "value IN (0, 1, 2, 145, 40585)"
_PARITY = "CASE WHEN value % 2 = 0 THEN 'even' ELSE 'odd' END"

BINARY_STRINGS_SQL = f"""
WITH {NUMBER_VALUES_CTE}
SELECT entry_id, value, {_BINARY} AS binary, length({_BINARY})::INTEGER AS digits
FROM nums WHERE ok AND program = 'binary'
"""

EVEN_CHECK_SQL = f"WITH {NUMBER_VALUES_CTE} SELECT entry_id, value, {_PARITY} AS parity FROM nums WHERE ok AND program = 'even'"

PERFECT_CHECK_SQL = (f"WITH {NUMBER_VALUES_CTE} SELECT entry_id, value, {_PERFECT} AS is_perfect "
                     "FROM nums WHERE ok AND program = 'perfect'")

STRONG_CHECK_SQL = (f"WITH {NUMBER_VALUES_CTE} SELECT entry_id, value, {_STRONG} AS is_strong "
                    "FROM nums WHERE ok AND program = 'strong'")

FIBONACCI_VALUES_SQL = f"""
WITH RECURSIVE {NUMBER_VALUES_CTE},
fib(i, a, b) AS (SELECT 0, 0::HUGEINT, 1::HUGEINT UNION ALL SELECT i + 1, b, a + b FROM fib WHERE i < 92)
SELECT entry_id, value AS n,
       CASE WHEN value <= 1 THEN value ELSE (SELECT a::BIGINT FROM fib WHERE i = value) END AS fib
FROM nums WHERE ok AND program = 'fibonacci'
"""

DIGIT_SUM_VALUES_SQL = (f"WITH {NUMBER_VALUES_CTE} SELECT entry_id, value, {_DIGIT_SUM} AS digit_sum "
                        "FROM nums WHERE ok AND program = 'digit_sum'")

NUMBER_CLASSIFICATION_SQL = f"""
WITH {NUMBER_VALUES_CTE}
SELECT entry_id, program, value, {_PARITY} AS parity, {_PERFECT} AS is_perfect, {_STRONG} AS is_strong,
       {_DIGIT_SUM} AS digit_sum, length({_BINARY})::INTEGER AS binary_digits
FROM nums WHERE ok
"""

BIT_PROFILE_SQL = f"""
WITH {NUMBER_VALUES_CTE},
v AS (SELECT program, value FROM nums WHERE ok AND value >= 0),
b AS (SELECT program, value, unnest(range(63)) AS bit FROM v)
SELECT program, bit::INTEGER AS bit, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE (value >> bit) & 1 = 1)::BIGINT AS ones
FROM b GROUP BY program, bit
"""

DIGIT_SUM_HISTOGRAM_SQL = f"""
WITH {NUMBER_VALUES_CTE}
SELECT program, {_DIGIT_SUM} AS digit_sum, count(*)::BIGINT AS n FROM nums WHERE ok GROUP BY ALL
"""

CALC_RESULTS_CTE = """
req AS (SELECT DISTINCT ON (request_id) * FROM calc_requests),
ex AS (SELECT *, CASE op WHEN 1 THEN a::HUGEINT + b WHEN 2 THEN a::HUGEINT - b WHEN 3 THEN a::HUGEINT * b END AS e
       FROM req),
res AS (SELECT request_id, a, b, op,
               CASE WHEN op IS NULL OR op NOT BETWEEN 1 AND 4 THEN 'invalid_op'
                    WHEN a IS NULL OR b IS NULL THEN 'missing_operand'
                    WHEN op = 4 AND b = 0 THEN 'divide_by_zero'
                    WHEN op <> 4 AND e NOT BETWEEN -9223372036854775808 AND 9223372036854775807 THEN 'overflow'
                    ELSE 'ok' END AS status, e FROM ex)
"""

CALCULATOR_RESULTS_SQL = f"""
WITH {CALC_RESULTS_CTE}
SELECT request_id, a, b, op, status,
       CASE WHEN status = 'ok' THEN (CASE WHEN op = 4 THEN a::DOUBLE / b::DOUBLE ELSE e::DOUBLE END) END AS result
FROM res
"""

ARITHMETIC_AUDIT_SQL = f"""
WITH {CALC_RESULTS_CTE},
r AS (SELECT op, status,
             CASE WHEN status = 'ok' THEN (CASE WHEN op = 4 THEN a::DOUBLE / b::DOUBLE ELSE e::DOUBLE END) END AS result
      FROM res)
SELECT r.op, calc_ops.name, status, count(*)::BIGINT AS n, min(result) AS min_result, max(result) AS max_result
FROM r LEFT JOIN calc_ops ON r.op = calc_ops.op GROUP BY r.op, calc_ops.name, status
"""

CLEAN_READINGS_CTE = """
ranked AS (SELECT *, row_number() OVER (PARTITION BY session_id, tick ORDER BY received_at, event_id) AS rk,
                  count(*) OVER (PARTITION BY session_id, tick) AS copies FROM key_log),
clean AS (SELECT session_id, tick, event_id, player_id, keycode,
                 CASE keycode WHEN 260 THEN 'L' WHEN 261 THEN 'R' WHEN 259 THEN 'U' WHEN 258 THEN 'D'
                              WHEN 32 THEN 'restart' WHEN 27 THEN 'quit' END AS cmd,
                 keycode IS NULL AS garbled, client_ts, received_at, copies::BIGINT AS copies
          FROM ranked WHERE rk = 1)
"""

KEY_LOG_INGEST_SQL = f"WITH {CLEAN_READINGS_CTE} SELECT * FROM clean"

SESSION_BOARDS_SQL = r"""
WITH a AS (SELECT session_id, coalesce(len(argv), 0) AS n, argv[1] AS a1,
                  regexp_extract(argv[2], '^[ \t\n\x0B\x0C\r]*([+-]?[0-9]+)x[ \t\n\x0B\x0C\r]*([+-]?[0-9]+)',
                                 ['w', 'h']) AS m
           FROM game_sessions),
b AS (SELECT session_id, n, a1, TRY_CAST(nullif(m.w, '') AS INTEGER) AS w, TRY_CAST(nullif(m.h, '') AS INTEGER) AS h
      FROM a)
SELECT session_id,
       (n = 0 OR (n = 2 AND a1 <> '-d') OR (n = 2 AND a1 = '-d' AND w IS NOT NULL AND h IS NOT NULL)) AS accepted,
       CASE WHEN n = 0 OR (n = 2 AND a1 <> '-d') THEN 46 WHEN n = 2 AND a1 = '-d' THEN
            CASE WHEN w IS NOT NULL AND h IS NOT NULL THEN w END END AS width,
       CASE WHEN n = 0 OR (n = 2 AND a1 <> '-d') THEN 20 WHEN n = 2 AND a1 = '-d' THEN
            CASE WHEN w IS NOT NULL AND h IS NOT NULL THEN h END END AS height
FROM b
"""

LATE_ARRIVALS_REPORT_SQL = f"""
WITH {CLEAN_READINGS_CTE},
d AS (SELECT session_id, tick, epoch_us(received_at) - epoch_us(client_ts) AS delay FROM clean)
SELECT session_id, count(*)::BIGINT AS readings, count(*) FILTER (WHERE delay >= 3600000000)::BIGINT AS late,
       floor(max(delay) / 1000000)::BIGINT AS max_delay_s, min(tick) FILTER (WHERE delay >= 3600000000) AS first_late_tick
FROM d GROUP BY session_id
"""

DELIVERY_DUPLICATES_REPORT_SQL = """
WITH s AS (SELECT session_id, count(*) AS rows, count(DISTINCT tick) AS readings FROM key_log GROUP BY session_id),
w AS (SELECT session_id, count(*) AS d FROM (SELECT DISTINCT * FROM key_log) GROUP BY session_id),
t AS (SELECT session_id, tick, count(DISTINCT event_id) AS e,
             count(DISTINCT (coalesce(keycode::VARCHAR, '~'), client_ts)) AS k FROM key_log GROUP BY ALL),
r AS (SELECT session_id, sum(e - 1) AS resends, count(*) FILTER (WHERE k > 1) AS conflicts FROM t GROUP BY ALL)
SELECT s.session_id, rows::BIGINT AS rows, readings::BIGINT AS readings, (rows - d)::BIGINT AS exact_repeats,
       resends::BIGINT AS resends, conflicts::BIGINT AS conflicts
FROM s JOIN w USING (session_id) JOIN r USING (session_id)
"""

TICK_GAP_REPORT_SQL = """
WITH t AS (SELECT DISTINCT session_id, tick FROM key_log),
p AS (SELECT session_id, tick, lag(tick) OVER (PARTITION BY session_id ORDER BY tick) AS prev FROM t)
SELECT session_id, prev + 1 AS gap_start, tick - 1 AS gap_end, tick - prev - 1 AS missing
FROM p WHERE tick - prev > 1
"""

KEYCODE_PROFILE_SQL = f"""
WITH {CLEAN_READINGS_CTE}
SELECT keycode, any_value(cmd) AS cmd, count(*)::BIGINT AS readings, count(DISTINCT session_id)::BIGINT AS sessions,
       min(tick) AS first_tick
FROM clean GROUP BY keycode
"""

DAILY_ACTIVITY_SQL = f"""
WITH {CLEAN_READINGS_CTE},
s AS (SELECT started_at::DATE AS day, count(*) AS started, count(DISTINCT player_id) AS players
      FROM game_sessions GROUP BY ALL),
r AS (SELECT (client_ts AT TIME ZONE 'UTC')::DATE AS day, count(*) AS readings, count(DISTINCT session_id) AS active
      FROM clean GROUP BY ALL)
SELECT coalesce(s.day, r.day) AS day, coalesce(started, 0)::BIGINT AS started, coalesce(players, 0)::BIGINT AS players,
       coalesce(readings, 0)::BIGINT AS readings, coalesce(active, 0)::BIGINT AS active
FROM s FULL JOIN r ON s.day = r.day
"""

PLAYER_RETENTION_SQL = """
WITH s AS (SELECT DISTINCT player_id, date_trunc('week', started_at)::DATE AS week FROM game_sessions),
c AS (SELECT player_id, min(week) AS cohort FROM s GROUP BY player_id),
z AS (SELECT cohort, count(*) AS size FROM c GROUP BY cohort)
SELECT cohort, ((week - cohort) // 7)::INTEGER AS week_no, any_value(size)::BIGINT AS size, count(*)::BIGINT AS returned,
       count(*) / any_value(size) AS share
FROM s JOIN c USING (player_id) JOIN z USING (cohort) GROUP BY cohort, week
"""

# Every moment at which a count can be the highest is compared with every session.
PEAK_CONCURRENCY_SQL = f"""
WITH {CLEAN_READINGS_CTE},
i AS (SELECT epoch_us(min(client_ts)) AS a, epoch_us(max(client_ts)) AS b FROM clean GROUP BY session_id),
h AS (SELECT unnest(range(lo, hi + 1)) * 3600000000 AS h
      FROM (SELECT min(a) // 3600000000 AS lo, max(b) // 3600000000 AS hi FROM i)),
m AS (SELECT h, h AS t FROM h UNION SELECT a - a % 3600000000, a FROM i),
n AS (SELECT h, t, count(*) AS n FROM m JOIN i ON a <= t AND t <= b GROUP BY h, t),
p AS (SELECT h, max(n) AS peak, arg_max(t, (n, -t)) AS t FROM n GROUP BY h),
s AS (SELECT h, count(*) AS sessions FROM h JOIN i ON a < h + 3600000000 AND b >= h GROUP BY h)
SELECT make_timestamp(h) AS hour, sessions::BIGINT AS sessions, peak::BIGINT AS peak, make_timestamp(t) AS peak_at
FROM p JOIN s USING (h)
"""

FRAME_PACING_SQL = f"""
WITH {CLEAN_READINGS_CTE},
f AS (SELECT a.session_id, epoch_us(b.client_ts) - epoch_us(a.client_ts) AS us
      FROM clean a JOIN clean b ON a.session_id = b.session_id AND b.tick = a.tick + 1),
r AS (SELECT client_version, session_id, us, row_number() OVER (PARTITION BY client_version ORDER BY us) AS rk,
             count(*) OVER (PARTITION BY client_version) AS n
      FROM f LEFT JOIN game_sessions USING (session_id))
SELECT client_version, count(DISTINCT session_id)::BIGINT AS sessions, count(*)::BIGINT AS frames, sum(us) / count(*) AS mean_us,
       median(us) AS median_us, min(us) FILTER (WHERE 100 * rk >= 99 * n) AS p99_us,
       count(*) FILTER (WHERE us >= 220000)::BIGINT AS stutters
FROM r GROUP BY client_version
"""

FEED_QUALITY_DAILY_SQL = f"""
WITH {CLEAN_READINGS_CTE},
u AS (SELECT 'array_submissions' AS source, program, submitted_at AS ts, sub_id AS id,
             sub_id NOT IN (SELECT sub_id FROM ({ARRAY_INGEST_SQL})) AS bad FROM array_submissions
      UNION ALL SELECT 'matrix_submissions', NULL, submitted_at, sub_id,
             sub_id NOT IN (SELECT sub_id FROM ({MATRIX_INGEST_SQL})) FROM matrix_submissions
      UNION ALL SELECT 'number_entries', e.program, entered_at, entry_id, NOT ok
             FROM number_entries e JOIN ({NUMBER_INGEST_SQL}) USING (entry_id)
      UNION ALL SELECT 'calc_requests', NULL, requested_at, request_id, status <> 'ok'
             FROM calc_requests JOIN ({CALCULATOR_RESULTS_SQL}) USING (request_id)
      UNION ALL SELECT 'game_sessions', NULL, started_at, session_id, NOT accepted
             FROM game_sessions JOIN ({SESSION_BOARDS_SQL}) USING (session_id))
SELECT make_timestamp(epoch_us(ts))::DATE AS day, source, program, count(*)::BIGINT AS deliveries,
       count(DISTINCT id)::BIGINT AS inputs, count(DISTINCT id) FILTER (WHERE bad)::BIGINT AS rejected
FROM u GROUP BY ALL
UNION ALL
SELECT make_timestamp(epoch_us(client_ts))::DATE, 'key_log', NULL, sum(copies)::BIGINT, count(*)::BIGINT,
       count(*) FILTER (WHERE garbled)::BIGINT
FROM clean GROUP BY ALL
"""

QUERIES: dict[str, str] = {
    "array_ingest": ARRAY_INGEST_SQL,
    "array_stats_report": ARRAY_STATS_REPORT_SQL,
    "array_frequency_report": ARRAY_FREQUENCY_REPORT_SQL,
    "array_reverse_export": ARRAY_REVERSE_EXPORT_SQL,
    "array_duplicate_report": ARRAY_DUPLICATE_REPORT_SQL,
    "array_parity_export": ARRAY_PARITY_EXPORT_SQL,
    "sort_values": SORT_VALUES_SQL,
    "power_sums": POWER_SUMS_SQL,
    "value_stats_by_program": VALUE_STATS_BY_PROGRAM_SQL,
    "global_median": GLOBAL_MEDIAN_SQL,
    "value_counts_global": VALUE_COUNTS_GLOBAL_SQL,
    "global_duplicate_counts": GLOBAL_DUPLICATE_COUNTS_SQL,
    "global_value_ranks": GLOBAL_VALUE_RANKS_SQL,
    "sequence_length_histogram": SEQUENCE_LENGTH_HISTOGRAM_SQL,
    "submission_resubmits": SUBMISSION_RESUBMITS_SQL,
    "matrix_ingest": MATRIX_INGEST_SQL,
    "matrix_transpose_export": MATRIX_TRANSPOSE_EXPORT_SQL,
    "matrix_shape_profile": MATRIX_SHAPE_PROFILE_SQL,
    "number_ingest": NUMBER_INGEST_SQL,
    "binary_strings": BINARY_STRINGS_SQL,
    "even_check": EVEN_CHECK_SQL,
    "perfect_check": PERFECT_CHECK_SQL,
    "strong_check": STRONG_CHECK_SQL,
    "fibonacci_values": FIBONACCI_VALUES_SQL,
    "digit_sum_values": DIGIT_SUM_VALUES_SQL,
    "number_classification": NUMBER_CLASSIFICATION_SQL,
    "bit_profile": BIT_PROFILE_SQL,
    "digit_sum_histogram": DIGIT_SUM_HISTOGRAM_SQL,
    "calculator_results": CALCULATOR_RESULTS_SQL,
    "arithmetic_audit": ARITHMETIC_AUDIT_SQL,
    "key_log_ingest": KEY_LOG_INGEST_SQL,
    "session_boards": SESSION_BOARDS_SQL,
    "late_arrivals_report": LATE_ARRIVALS_REPORT_SQL,
    "delivery_duplicates_report": DELIVERY_DUPLICATES_REPORT_SQL,
    "tick_gap_report": TICK_GAP_REPORT_SQL,
    "keycode_profile": KEYCODE_PROFILE_SQL,
    "daily_activity": DAILY_ACTIVITY_SQL,
    "player_retention": PLAYER_RETENTION_SQL,
    "peak_concurrency": PEAK_CONCURRENCY_SQL,
    "frame_pacing": FRAME_PACING_SQL,
    "feed_quality_daily": FEED_QUALITY_DAILY_SQL,
}
