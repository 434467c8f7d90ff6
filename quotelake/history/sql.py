"""DuckDB reference queries that define the expected output of the upload history jobs."""

from quotelake.sql import day, number, price, trend, upload, week


def _deduplicate_lines_sql(relation: str) -> str:
    return f"""(
        SELECT *, {day('date_text')} AS date, {price('price_text')} AS price FROM {relation} WHERE date IS NOT NULL
        QUALIFY line_no = min(line_no) OVER (PARTITION BY file_name, upload_id, date))"""


UPLOAD_DIFF = f"""
    WITH content AS {_deduplicate_lines_sql('bronze_prices')},
    uploads AS (
        SELECT *, lag(upload_id) OVER (PARTITION BY file_name ORDER BY upload_id) AS previous_upload_id
        FROM (SELECT DISTINCT file_name, upload_id FROM bronze_prices)),
    earlier AS (
        SELECT u.file_name, u.upload_id, date, price
        FROM uploads u JOIN content c ON c.file_name = u.file_name AND c.upload_id = u.previous_upload_id),
    outcomes AS (
        SELECT file_name, upload_id,
               CASE WHEN e.date IS NULL THEN 'added' WHEN c.date IS NULL THEN 'removed'
                    WHEN c.price IS DISTINCT FROM e.price THEN 'changed' ELSE 'unchanged' END AS outcome
        FROM content c FULL JOIN earlier e USING (file_name, upload_id, date))
    SELECT file_name, upload_id, previous_upload_id,
           count(*) FILTER (outcome = 'added') AS added, count(*) FILTER (outcome = 'removed') AS removed,
           count(*) FILTER (outcome = 'changed') AS changed, count(*) FILTER (outcome = 'unchanged') AS unchanged
    FROM uploads LEFT JOIN outcomes USING (file_name, upload_id) GROUP BY ALL"""

PRICE_REVISION_HISTORY = f"""
    WITH marked AS (
        SELECT file_name, date, upload_id, price,
               row_number() OVER w = 1 OR price IS DISTINCT FROM lag(price) OVER w AS starts
        FROM {_deduplicate_lines_sql('bronze_prices')} WINDOW w AS (PARTITION BY file_name, date ORDER BY upload_id)),
    versions AS (
        SELECT file_name, date, version_no, max(price) AS price, min(upload_id) AS from_upload_id, count(*) AS uploads
        FROM (SELECT *, (sum(starts::INTEGER) OVER (PARTITION BY file_name, date ORDER BY upload_id))::INTEGER
                            AS version_no FROM marked)
        GROUP BY ALL)
    SELECT file_name, date, version_no, price, from_upload_id,
           lead(from_upload_id) OVER (PARTITION BY file_name, date ORDER BY version_no) AS to_upload_id, uploads
    FROM versions"""

PRICES_AS_KNOWN_AT = f"""
    WITH early_lines AS (SELECT * FROM bronze_prices WHERE uploaded_at < TIMESTAMPTZ '2024-12-20 00:00:00+00'),
    known AS {_deduplicate_lines_sql(upload('early_lines'))},
    today AS {_deduplicate_lines_sql(upload('bronze_prices'))}
    SELECT file_name, date, k.price AS price_then, t.price AS price_now, k.price IS DISTINCT FROM t.price AS restated
    FROM known k LEFT JOIN today t USING (file_name, date)"""

STITCH_TREND_UPLOADS = f"""
    WITH kept AS (
        SELECT file_name, upload_id, {week('week_text')} AS date, {trend('trend_text')} AS value
        FROM bronze_trends WHERE date IS NOT NULL AND value > 0
        QUALIFY line_no = min(line_no) OVER (PARTITION BY file_name, upload_id, date)),
    aged AS (SELECT *, dense_rank() OVER (PARTITION BY file_name ORDER BY upload_id DESC) AS age FROM kept),
    steps AS (
        SELECT DISTINCT file_name, 1 AS age, 1.0::DOUBLE AS step FROM aged
        UNION ALL
        SELECT o.file_name, o.age, sum(n.value) / sum(o.value)
        FROM aged o JOIN aged n ON n.file_name = o.file_name AND n.date = o.date AND n.age = o.age - 1 GROUP BY ALL),
    factors AS (
        SELECT file_name, age, product(step) OVER w AS factor FROM steps
        WINDOW w AS (PARTITION BY file_name ORDER BY age) QUALIFY count(*) OVER w = age)
    SELECT file_name, date, max(upload_id) AS upload_id, arg_max(value * factor, upload_id) AS interest
    FROM aged JOIN factors USING (file_name, age) GROUP BY ALL"""

_VOLUME_TEXT = "trim(vol_text, ' ')"
_CHANGE_TEXT = "trim(change_text, ' ')"

PARSE_DAILY_BARS = f"""
    SELECT file_name, date, open_price, high_price, low_price, close_price,
           CASE WHEN isfinite(volume) THEN volume END AS volume, change_pct
    FROM (
        SELECT file_name, date, {price('open_text', 'DOUBLE')} AS open_price,
               {price('high_text', 'DOUBLE')} AS high_price, {price('low_text', 'DOUBLE')} AS low_price,
               {price('price_text', 'DOUBLE')} AS close_price,
               {number(f"regexp_replace({_VOLUME_TEXT}, '[KMB]$', '')")}
                   * CASE right({_VOLUME_TEXT}, 1) WHEN 'K' THEN 1e3 WHEN 'M' THEN 1e6 WHEN 'B' THEN 1e9 ELSE 1 END
                   AS volume,
               CASE WHEN ends_with({_CHANGE_TEXT}, '%') THEN {number(f"left({_CHANGE_TEXT}, -1)")} END AS change_pct
        FROM {_deduplicate_lines_sql(upload('bronze_prices'))})"""

PERIOD_CANDLES = f"""
    SELECT file_name, grain, date_trunc(grain, date)::DATE AS period_start, count(*) AS bars,
           first(open_price ORDER BY date) FILTER (open_price IS NOT NULL) AS open_price,
           max(high_price) AS high_price, min(low_price) AS low_price,
           last(close_price ORDER BY date) FILTER (close_price IS NOT NULL) AS close_price, sum(volume) AS volume
    FROM (SELECT *, unnest(['week', 'month', 'year']) AS grain FROM ({PARSE_DAILY_BARS})) GROUP BY ALL"""
