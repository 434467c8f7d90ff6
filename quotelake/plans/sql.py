"""DuckDB reference queries that define the expected output of the batch jobs."""

from quotelake.sql import (
    BRONZE_RUN_CTE,
    LATEST_UPDATES_CTE,
    STORED_SERIES_CTE,
    day,
    gold,
    number,
    price,
    run,
    trend,
    upload,
    week,
)

_LANDING_LINES_CTE = r"""
    numbered_lines AS (
        SELECT file_path AS file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
        FROM (SELECT file_path, regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n') AS lines
              FROM landing_files)),
    data_lines AS (
        SELECT file_name, line FROM numbered_lines WHERE trim(line, ' ') <> ''
        QUALIFY place > min(place) OVER (PARTITION BY file_name)),
    fields AS (
        SELECT file_name,
               list_transform(regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1),
                              lambda field: nullif(trim(field, '"'), '')) AS field
        FROM data_lines),
    price_lines AS (
        SELECT file_name, field[1] AS date_text, field[2] AS price_text, field[3] AS open_text,
               field[4] AS high_text, field[5] AS low_text, field[6] AS vol_text, field[7] AS change_text
        FROM fields WHERE file_name IN (SELECT hist_file FROM ticker_manifest)),
    trend_lines AS (
        SELECT file_name, field[1] AS week_text, field[2] AS trend_text
        FROM fields WHERE file_name IN (SELECT trend_file FROM ticker_manifest))"""

_UPLOADABLE_FILTER = "NOT contains(file_name, '/') AND ends_with(file_name, '.csv')"

INGEST_LANDING = f"""
    WITH {_LANDING_LINES_CTE},
    uses AS (
        SELECT hist_file AS file_name, 'hist' AS role, ticker FROM ticker_manifest
        UNION ALL SELECT trend_file, 'trend', ticker FROM ticker_manifest)
    SELECT file_name, coalesce(role, 'unlisted') AS role, ticker, strlen(body) AS size_bytes,
           coalesce(lines, 0) AS data_lines
    FROM (SELECT file_path AS file_name, body FROM landing_files)
    LEFT JOIN (SELECT file_name, count(*) AS lines FROM data_lines GROUP BY ALL) USING (file_name)
    LEFT JOIN uses USING (file_name) WHERE {_UPLOADABLE_FILTER}"""

IDENTIFY_LANDING_FILES = f"""
    WITH {_LANDING_LINES_CTE},
    typed AS (
        SELECT file_name AS file_path, {day('field[1]')} AS date, {week('field[1]')} AS week,
               {price('field[2]')} AS price
        FROM fields),
    files AS (
        SELECT file_path, count(date) AS price_rows, count(week) AS trend_rows
        FROM landing_files LEFT JOIN typed USING (file_path) GROUP BY file_path),
    known AS (
        SELECT DISTINCT file_name, {day('date_text')} AS date, {price('price_text')} AS price
        FROM {upload('bronze_prices')}),
    closest AS (
        SELECT file_path, file_name AS known_file, count(*) AS shared_quotes
        FROM (SELECT DISTINCT file_path, date, price FROM typed WHERE price > 0) JOIN known USING (date, price)
        WHERE file_path IN (SELECT file_path FROM files WHERE price_rows > trend_rows)
        GROUP BY file_path, file_name HAVING count(*) >= 5
        QUALIFY row_number() OVER (
            PARTITION BY file_path ORDER BY count(*) DESC, file_name <> file_path, file_name) = 1)
    SELECT file_path,
           CASE WHEN price_rows > trend_rows THEN 'hist' WHEN price_rows < trend_rows THEN 'trend' ELSE 'unknown' END
               AS role,
           price_rows, trend_rows, known_file, shared_quotes
    FROM files LEFT JOIN closest USING (file_path)"""

EXPIRE_RAW_UPLOADS = """
    WITH uploads AS (
        SELECT role, file_name, upload_id, epoch_us(max(uploaded_at)) AS micros, count(*) AS lines
        FROM (SELECT 'hist' AS role, file_name, upload_id, uploaded_at FROM bronze_prices
              UNION ALL SELECT 'trend', file_name, upload_id, uploaded_at FROM bronze_trends)
        GROUP BY ALL),
    judged AS (
        SELECT *, EXISTS (
            FROM uploads newer WHERE role = u.role AND file_name = u.file_name AND upload_id > u.upload_id
                AND micros < (SELECT max(micros) FROM uploads) - 90 * 86400000000) AS gone
        FROM uploads u)
    SELECT role, file_name, count(*) FILTER (NOT gone) AS kept_uploads, sum(if(gone, 0, lines))::BIGINT AS kept_rows,
           count(*) FILTER (gone) AS removed_uploads, sum(if(gone, lines, 0))::BIGINT AS removed_rows,
           min(upload_id) FILTER (NOT gone) AS oldest_upload_id
    FROM judged GROUP BY role, file_name"""

SCAN_PRICE_CSV = f"WITH {_LANDING_LINES_CTE} SELECT * FROM price_lines"

SCAN_TREND_CSV = f"""
    WITH {_LANDING_LINES_CTE}
    SELECT file_name, {week('week_text')} AS date, {trend('trend_text')} AS g_trend FROM trend_lines"""

SILVER_PRICES = f"WITH {BRONZE_RUN_CTE} SELECT * FROM silver_p"

SILVER_TRENDS = f"WITH {BRONZE_RUN_CTE} SELECT * FROM silver_t"

ISOLATE_FAILURES = f"WITH {BRONZE_RUN_CTE} SELECT * FROM status"

MARKET_FULL_RUN = f"WITH {BRONZE_RUN_CTE} SELECT * FROM published"

LANDING_TO_WAREHOUSE = f"""
    WITH {_LANDING_LINES_CTE},
    {run(f'(FROM price_lines WHERE {_UPLOADABLE_FILTER})', f'(FROM trend_lines WHERE {_UPLOADABLE_FILTER})')}
    SELECT * FROM published"""

CHECK_AVAILABILITY = f"""
    WITH {BRONZE_RUN_CTE}
    SELECT ticker, count(date) > 0 AS published, count(date) AS row_count, count(price) AS priced_rows,
           count(trend) AS trend_rows, count(pricema + trend_i) AS usable_rows,
           min(date) AS first_date, max(date) AS last_date,
           ((SELECT max(date) FROM published WHERE price IS NOT NULL)
               - max(date) FILTER (price IS NOT NULL))::INTEGER AS days_behind
    FROM ticker_manifest LEFT JOIN published USING (ticker) GROUP BY ticker"""

RESUME_STOPPED_RUN = f"""
    WITH {BRONZE_RUN_CTE}
    SELECT ticker, CASE status WHEN 'ok' THEN 'published' ELSE 'failed' END AS state, count(date) AS row_count,
           max(date) AS last_date, avg(pricema) AS mean_pricema, avg(trend_i) AS mean_trend_i
    FROM status LEFT JOIN published USING (ticker) GROUP BY ticker, status"""

ALIGN_SERIES = f"""
    WITH {STORED_SERIES_CTE}
    SELECT ticker, date, price, g_trend, coalesce(price_rows, 0) AS price_rows, coalesce(trend_rows, 0) AS trend_rows
    FROM aligned"""

PREVIEW_ROWS = f"""
    WITH {STORED_SERIES_CTE}
    SELECT ticker, (row_number() OVER (PARTITION BY ticker ORDER BY date))::INTEGER AS row_no, date, price, g_trend
    FROM aligned QUALIFY row_no <= 20"""

EXPORT_SORTED_HISTORY = f"""
    WITH {STORED_SERIES_CTE}
    SELECT row_number() OVER (ORDER BY ticker, date) AS row_no, ticker, date, price, g_trend FROM aligned"""

_STORED_GOLD = gold("stored_p", "stored_t")

GOLD_SERIES = f"WITH {STORED_SERIES_CTE} SELECT * FROM {_STORED_GOLD}"

UPSERT_PRICE_UPDATES = f"""
    WITH {STORED_SERIES_CTE}, {LATEST_UPDATES_CTE}
    SELECT ticker, date, coalesce(u.price, s.price) AS price,
           CASE WHEN update_id IS NULL THEN 'stored' WHEN price_rows IS NULL THEN 'inserted' ELSE 'updated' END
               AS origin,
           update_id
    FROM stored_p s FULL JOIN newest_p u USING (ticker, date)"""

INCREMENTAL_GOLD = f"""
    WITH {STORED_SERIES_CTE}, {LATEST_UPDATES_CTE},
    prices AS (
        SELECT ticker, date, coalesce(u.price, s.price) AS price
        FROM stored_p s FULL JOIN newest_p u USING (ticker, date)),
    trends AS (
        SELECT ticker, date, coalesce(u.g_trend, s.g_trend) AS g_trend
        FROM stored_t s FULL JOIN newest_t u USING (ticker, date))
    SELECT * FROM {gold('prices', 'trends')}"""

_CURRENT_PRICES = upload("bronze_prices")
_LINE_KEYS = "upload_id, line_no"
_DATE_WINDOW = "PARTITION BY ticker ORDER BY date"

PARSED_DATES = (
    f"SELECT {_LINE_KEYS}, date_text, {day('date_text')} AS date FROM bronze_prices"
)

PRICES_WITHOUT_COMMAS = f"SELECT {_LINE_KEYS}, price_text, replace(price_text, ',', '') AS plain_text FROM bronze_prices"

PARSED_PRICES = f"SELECT {_LINE_KEYS}, price_text, {number('price_text', 'FLOAT')} AS price FROM bronze_prices"

MASKED_PRICES = f"""
    SELECT {_LINE_KEYS}, {number('price_text', 'FLOAT')} AS quoted, {price('price_text')} AS price FROM bronze_prices"""

DATES_AND_PRICES = f"""
    SELECT file_name, {day('date_text')} AS date, {price('price_text')} AS price FROM {_CURRENT_PRICES}"""

PRICES_IF_ALL_DROP = f"WITH {BRONZE_RUN_CTE} SELECT ticker, date, price FROM unique_prices WHERE price IS NOT NULL"

PRICES_IF_ALL_FILL = f"""
    WITH {BRONZE_RUN_CTE}
    SELECT ticker, date, last_value(price IGNORE NULLS) OVER ({_DATE_WINDOW} ROWS 10 PRECEDING) AS price
    FROM unique_prices"""

ALL_DATES = """
    SELECT ticker, quote_date AS date FROM stored_prices WHERE quote_date IS NOT NULL
    UNION ALL SELECT ticker, week_date FROM stored_trends WHERE week_date IS NOT NULL"""

DATE_SPINE = f"SELECT DISTINCT * FROM ({ALL_DATES})"

PRICES_ON_SPINE = f"WITH {STORED_SERIES_CTE} SELECT ticker, date, price FROM aligned"

SORTED_SERIES = f"WITH {STORED_SERIES_CTE} SELECT ticker, date, price, g_trend FROM aligned ORDER BY ticker, date"

PRICE_FALLBACKS = f"""
    WITH {STORED_SERIES_CTE}
    SELECT ticker, date, stored_price, fallback, coalesce(stored_price, fallback) AS price
    FROM (SELECT ticker, date, price AS stored_price,
                 coalesce(lag(price, 1) OVER w, lag(price, 2) OVER w) AS fallback
          FROM aligned WINDOW w AS ({_DATE_WINDOW}))"""

CARRIED_PRICES = (
    f"WITH {STORED_SERIES_CTE} SELECT ticker, date, price FROM {_STORED_GOLD}"
)

SPREAD_TRENDS = f"""
    WITH {STORED_SERIES_CTE}
    SELECT ticker, date, g_trend,
           first_value(g_trend IGNORE NULLS) OVER ({_DATE_WINDOW} ROWS BETWEEN CURRENT ROW AND 6 FOLLOWING) AS week_trend
    FROM aligned"""

PRICE_AVERAGES = (
    f"WITH {STORED_SERIES_CTE} SELECT ticker, date, price, pricema FROM {_STORED_GOLD}"
)

SMOOTHED_TRENDS = f"WITH {STORED_SERIES_CTE} SELECT ticker, date, g_trend, trendma FROM {_STORED_GOLD}"

GOLD_UNDER_PUBLISHED_NAMES = f"""
    WITH {STORED_SERIES_CTE}
    SELECT ticker, date, price, g_trend AS trend, pricema, trendma AS trend_i FROM {_STORED_GOLD}"""

PRICES_AS_LAYER = f"WITH {STORED_SERIES_CTE} SELECT ticker, date, price FROM stored_p"
