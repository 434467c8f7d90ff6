"""DuckDB reference queries that define the expected results of the data quality audits."""

from quotelake.history.sql import PARSE_DAILY_BARS
from quotelake.sql import (
    BRONZE_RUN_CTE,
    CLOSES_CTE,
    READINGS_CTE,
    STORED_SERIES_CTE,
    day,
    gold,
    number,
    price,
    run,
    upload,
)

QUARANTINE_PRICE_ROWS = f"""
    SELECT * FROM (
        SELECT upload_id, line_no, file_name, date_text, price_text,
               CASE WHEN date IS NULL THEN 'bad_date'
                    WHEN line_no > min(line_no) OVER (PARTITION BY file_name, upload_id, date) THEN 'repeated_date'
                    WHEN price = -1 THEN 'missing_price' WHEN price IS NULL THEN 'bad_price' END AS reason
        FROM (SELECT *, {day('date_text')} AS date, {number('price_text', 'FLOAT')} AS price FROM bronze_prices))
    WHERE reason IS NOT NULL"""

AUDIT_MANIFEST_FILES = """
    WITH named AS (
        SELECT role, file_name, count(*) AS tickers
        FROM (SELECT 'hist' AS role, hist_file AS file_name FROM ticker_manifest
              UNION ALL SELECT 'trend', trend_file FROM ticker_manifest)
        WHERE file_name IS NOT NULL GROUP BY ALL),
    uploaded AS (
        SELECT role, file_name, count(DISTINCT upload_id) AS uploads, count(*) FILTER (is_current) AS current_rows,
               max(uploaded_at) AS last_uploaded_at
        FROM (SELECT *, upload_id = max(upload_id) OVER (PARTITION BY role, file_name) AS is_current
              FROM (SELECT 'hist' AS role, file_name, upload_id, uploaded_at FROM bronze_prices
                    UNION ALL SELECT 'trend', file_name, upload_id, uploaded_at FROM bronze_trends))
        GROUP BY ALL)
    SELECT role, file_name, coalesce(n.tickers, 0) AS tickers, coalesce(u.uploads, 0) AS uploads,
           coalesce(u.current_rows, 0) AS current_rows, last_uploaded_at,
           CASE WHEN u.uploads IS NULL THEN 'missing' WHEN n.tickers IS NULL THEN 'orphan'
                WHEN n.tickers > 1 THEN 'shared' ELSE 'ok' END AS state
    FROM named n FULL JOIN uploaded u USING (role, file_name)"""

AUDIT_DAILY_BARS = f"""
    WITH bars AS ({PARSE_DAILY_BARS})
    SELECT file_name, date, 'high_below_low' AS rule FROM bars WHERE high_price < low_price
    UNION ALL
    SELECT file_name, date, 'open_out_of_range' FROM bars WHERE open_price > high_price OR open_price < low_price
    UNION ALL
    SELECT file_name, date, 'close_out_of_range' FROM bars WHERE close_price > high_price OR close_price < low_price
    UNION ALL
    SELECT b.file_name, b.date, 'change_mismatch'
    FROM bars b JOIN bars p ON p.file_name = b.file_name AND p.date = b.date - 1
    WHERE p.close_price > 0 AND abs(100 * (b.close_price / p.close_price - 1) - b.change_pct) > 0.25"""

FILL_PROVENANCE = f"""
    WITH {BRONZE_RUN_CTE},
    numbered AS (
        SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) AS n
        FROM unique_prices WHERE drop_flag IS DISTINCT FROM 'Y')
    SELECT m.ticker, m.date, q.date AS source_date, (m.n - q.n)::INTEGER AS rows_back,
           (m.date - q.date)::INTEGER AS days_back, CASE WHEN m.n - q.n <= 10 THEN q.price END AS price
    FROM (FROM numbered WHERE price IS NULL) m
    ASOF LEFT JOIN (FROM numbered WHERE price IS NOT NULL) q ON q.ticker = m.ticker AND q.date < m.date"""


def _build_published_sql(drop_flag: str) -> str:
    manifest = f"(SELECT * REPLACE ('{drop_flag}' AS drop_flag) FROM ticker_manifest)"
    return f"(WITH {run(upload('bronze_prices'), upload('bronze_trends'), manifest)} FROM published)"


DROP_VS_FILL_IMPACT = f"""
    SELECT ticker, count(f.date) AS fill_rows, count(d.date) AS drop_rows,
           count(f.date) - count(f.price) AS fill_null_prices, count(d.date) - count(d.price) AS drop_null_prices,
           max(abs(f.pricema - d.pricema)) AS max_pricema_gap
    FROM {_build_published_sql('N')} f FULL JOIN {_build_published_sql('Y')} d USING (ticker, date) GROUP BY ticker"""

_ROW_CATEGORIES = (
    "superseded",
    "undated",
    "blocked",
    "valid",
    "dropped",
    "filled",
    "unfilled",
)

RECONCILE_LAYERS = f"""
    WITH typed AS (
        SELECT ticker, drop_flag, {day('date_text')} AS date, {price('price_text')} AS price,
               upload_id < max(upload_id) OVER (PARTITION BY ticker) AS is_old
        FROM ticker_manifest JOIN bronze_prices ON file_name = hist_file),
    classed AS (
        SELECT ticker,
               CASE WHEN is_old THEN 'superseded' WHEN date IS NULL THEN 'undated'
                    WHEN count(*) OVER part > count(DISTINCT date) OVER part THEN 'blocked'
                    WHEN price IS NOT NULL THEN 'valid' WHEN drop_flag = 'Y' THEN 'dropped'
                    WHEN count(price) OVER (part ORDER BY date ROWS 10 PRECEDING) > 0 THEN 'filled'
                    ELSE 'unfilled' END AS class
        FROM typed WINDOW part AS (PARTITION BY ticker, is_old, date IS NULL))
    SELECT ticker, count(class) AS bronze_rows,
           {', '.join(f"count(*) FILTER (class = '{name}') AS {name}" for name in _ROW_CATEGORIES)}
    FROM ticker_manifest LEFT JOIN classed USING (ticker) GROUP BY ticker"""

PRICE_OUTAGES = f"""
    WITH {CLOSES_CTE}
    SELECT a.ticker, a.date + 1 AS first_day, b.date - 1 AS last_day, (b.date - a.date - 1)::INTEGER AS days,
           (SELECT count(DISTINCT quote_date) FROM stored_prices s
            WHERE s.ticker = a.ticker AND s.quote_date > a.date AND s.quote_date < b.date)::INTEGER AS blank_days,
           a.price AS price_before, b.price AS price_after
    FROM closes a JOIN closes b ON b.ticker = a.ticker AND b.n = a.n + 1 WHERE b.date - a.date > 1"""

STALE_PRICE_RUNS = f"""
    WITH {CLOSES_CTE}
    SELECT ticker, min(date) AS first_date, max(date) AS last_date, count(*) AS closes, price,
           max(n) = max(last_n) AS ongoing
    FROM (SELECT *, n - row_number() OVER (PARTITION BY ticker, price ORDER BY date) AS island,
                 max(n) OVER (PARTITION BY ticker) AS last_n FROM closes)
    GROUP BY ticker, price, island HAVING count(*) >= 5"""

PRICE_SPIKES = f"""
    WITH {CLOSES_CTE}
    SELECT ticker, date, price, local_median, close / local_median AS ratio
    FROM (SELECT *, median(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
                        AS local_median FROM closes)
    WHERE close > 2 * local_median OR close < local_median / 2"""

ADJUST_REDENOMINATIONS = f"""
    WITH {CLOSES_CTE},
    breaks AS (
        SELECT b.ticker, b.date, round(log10(b.close / a.close)) AS exponent
        FROM closes a JOIN closes b ON b.ticker = a.ticker AND b.n = a.n + 1
        WHERE b.close >= 50 * a.close OR a.close >= 50 * b.close)
    SELECT *, price::DOUBLE * pow(10, shift) AS adjusted_price
    FROM (SELECT c.ticker, c.date, c.price, coalesce(sum(exponent), 0)::INTEGER AS shift
          FROM closes c LEFT JOIN breaks b ON b.ticker = c.ticker AND b.date > c.date GROUP BY ALL)"""

_DUPLICATE_MONTHS_CTE = """
    months AS (
        SELECT ticker, date_trunc('month', date)::DATE AS month_start, count(*) AS closes,
               list((date, price) ORDER BY date) AS content
        FROM closes GROUP BY ALL HAVING count(DISTINCT price) >= 10),
    copies AS (
        SELECT ticker, month_start, closes, count(*) OVER same AS group_size, min(ticker) OVER same AS group_ticker
        FROM months WINDOW same AS (PARTITION BY content) QUALIFY group_size > 1)"""

COPIED_SERIES = f"WITH {CLOSES_CTE}, {_DUPLICATE_MONTHS_CTE} SELECT * FROM copies"

COPIED_SERIES_GROUPS = f"""
    WITH RECURSIVE {CLOSES_CTE}, {_DUPLICATE_MONTHS_CTE},
    links AS (SELECT ticker AS a, group_ticker AS b FROM copies UNION SELECT group_ticker, ticker FROM copies),
    reached(ticker, label) AS (
        SELECT DISTINCT ticker, ticker FROM closes
        UNION SELECT b, label FROM reached JOIN links ON a = ticker WHERE label < b)
    SELECT *, count(*) OVER (PARTITION BY group_ticker) AS group_size
    FROM (SELECT ticker, min(label) AS group_ticker FROM reached GROUP BY ticker)"""

DECIMAL_COMMA_PRICES = f"""
    SELECT file_name, upload_id, line_no, {day('date_text')} AS date, price_text, {number('text')} AS read_as,
           {number("replace(replace(text, '.', ''), ',', '.')")} AS meant_as
    FROM (SELECT *, trim(price_text, ' ') AS text FROM {upload('bronze_prices')})
    WHERE regexp_full_match(text, '[+-]?([0-9]{{1,3}}([.][0-9]{{3}})+|[0-9]+),[0-9]+')
      AND NOT regexp_full_match(text, '[+-]?[1-9][0-9]{{0,2}},[0-9]{{3}}')"""

CONFLICTING_QUOTES = """
    SELECT ticker, quote_date AS date, count(*) AS quotes, min(price) AS low_price, max(price) AS high_price,
           max(price::DOUBLE) / min(price::DOUBLE) - 1 AS spread
    FROM stored_prices WHERE quote_date IS NOT NULL AND isfinite(price) AND price > 0
    GROUP BY ALL HAVING count(DISTINCT price) > 1"""

LOOKAHEAD_BIAS = f"""
    WITH {STORED_SERIES_CTE}, {READINGS_CTE},
    enriched AS (
        SELECT *,
               count(g_trend) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 1 FOLLOWING AND 6 FOLLOWING) AS ahead
        FROM {gold('stored_p', 'stored_t')})
    SELECT g.ticker, count(*) AS smoothed_rows, count(*) FILTER (g.g_trend IS NULL AND ahead > 0) AS looking_ahead,
           avg(abs(trendma - r.g_trend)) AS mean_gap, max(abs(trendma - r.g_trend)) AS max_gap
    FROM enriched g ASOF LEFT JOIN readings r ON r.ticker = g.ticker AND r.date <= g.date
    WHERE trendma IS NOT NULL GROUP BY ALL"""
