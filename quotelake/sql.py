"""DuckDB SQL expressions and CTEs shared by all packages.

Each package's ``sql`` module provides simple, unoptimized reference implementations of its queries,
run against views of the input tables. The tests compare Spark's results with them.
"""


def day(column: str) -> str:
    """Build an expression that parses a price file's ``MM/dd/yyyy`` date, or yields null if invalid."""
    is_valid = f"regexp_full_match({column}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') AND NOT ends_with({column}, '0000')"
    return f"(CASE WHEN {is_valid} THEN try_strptime({column}, '%m/%d/%Y')::DATE END)"


def week(column: str) -> str:
    """Build an expression that parses a trend file's ``yyyy-MM-dd`` date, or yields null if invalid."""
    is_valid = f"regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND NOT starts_with({column}, '0000')"
    return f"(CASE WHEN {is_valid} THEN try_strptime({column}, '%Y-%m-%d')::DATE END)"


def number(column: str, dtype: str = "DOUBLE") -> str:
    """Build an expression that parses a finite decimal number, or yields null if invalid."""
    cleaned = f"trim(replace({column}, ',', ''), ' ')"
    is_valid = f"regexp_full_match({cleaned}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
    return f"(CASE WHEN {is_valid} AND isfinite(try_cast({cleaned} AS {dtype})) THEN try_cast({cleaned} AS {dtype}) END)"


def price(column: str, dtype: str = "FLOAT") -> str:
    """Build an expression that parses a price, mapping the missing-value sentinel -1 to null."""
    return f"nullif({number(column, dtype)}, -1)"


def trend(column: str) -> str:
    """Build an expression that parses an integer trend value, or yields null if invalid."""
    return f"(CASE WHEN regexp_full_match({column}, '[+-]?[0-9]+') THEN try_cast({column} AS INTEGER) END)"


def upload(table: str, agg_func: str = "max") -> str:
    """Build a subquery for the lines of each file's latest upload, or its earliest if ``agg_func`` is ``min``."""
    return f"(SELECT * FROM {table} QUALIFY upload_id = {agg_func}(upload_id) OVER (PARTITION BY file_name))"


def gold(prices: str, trends: str) -> str:
    """Build the gold subquery from two series with unique dates, using a date spine and two outer joins."""
    return f"""(
        SELECT ticker, date, price, g_trend,
               avg(price::DOUBLE) OVER (PARTITION BY ticker ORDER BY date ROWS 13 PRECEDING) AS pricema,
               avg(week_trend) OVER (PARTITION BY ticker ORDER BY date ROWS 6 PRECEDING) AS trendma
        FROM (
            SELECT ticker, date, g_trend,
                   coalesce(price, lag(price, 1) OVER w, lag(price, 2) OVER w) AS price,
                   first_value(g_trend IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND 6 FOLLOWING) AS week_trend
            FROM (SELECT ticker, date FROM {prices} UNION SELECT ticker, date FROM {trends}) spine
            LEFT JOIN {prices} USING (ticker, date) LEFT JOIN {trends} USING (ticker, date)
            WINDOW w AS (PARTITION BY ticker ORDER BY date)))"""


def run(price_lines: str, trend_lines: str, manifest: str = "ticker_manifest") -> str:
    """Build the CTEs for a pipeline run, producing ``status``, ``silver_p``, ``silver_t`` and ``published``."""
    return f"""
    price_rows AS (
        SELECT ticker, drop_flag, {day('date_text')} AS date, {price('price_text')} AS price
        FROM {manifest} JOIN {price_lines} ON file_name = hist_file),
    trend_rows AS (
        SELECT ticker, {week('week_text')} AS date, {trend('trend_text')} AS g_trend
        FROM {manifest} JOIN {trend_lines} ON file_name = trend_file),
    price_counts AS (
        SELECT ticker, count(*) AS lines, count(date) AS dated, count(DISTINCT date) AS dates
        FROM price_rows GROUP BY ticker),
    trend_counts AS (
        SELECT ticker, count(*) AS lines, count(date) AS dated, count(DISTINCT date) AS dates
        FROM trend_rows GROUP BY ticker),
    status AS (
        SELECT ticker, CASE WHEN reason IS NULL THEN 'ok' ELSE 'failed' END AS status, reason, dated_rows,
               all_rows - dated_rows AS undated_rows
        FROM (
            SELECT ticker,
                   CASE WHEN p.lines IS NULL THEN 'hist_missing' WHEN p.dated = 0 THEN 'hist_undated'
                        WHEN p.dated > p.dates THEN 'hist_repeats_date'
                        WHEN t.lines IS NULL THEN 'trend_missing' WHEN t.dated = 0 THEN 'trend_undated'
                        WHEN t.dated > t.dates THEN 'trend_repeats_date' END AS reason,
                   coalesce(p.dated, 0) + coalesce(t.dated, 0) AS dated_rows,
                   coalesce(p.lines, 0) + coalesce(t.lines, 0) AS all_rows
            FROM {manifest} LEFT JOIN price_counts p USING (ticker) LEFT JOIN trend_counts t USING (ticker))),
    unique_prices AS (
        SELECT price_rows.* FROM price_rows JOIN price_counts USING (ticker)
        WHERE date IS NOT NULL AND dated = dates),
    silver_p AS (
        SELECT ticker, date, price FROM unique_prices WHERE drop_flag = 'Y' AND price IS NOT NULL
        UNION ALL
        SELECT ticker, date, last_value(price IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date ROWS 10 PRECEDING)
        FROM unique_prices WHERE drop_flag IS DISTINCT FROM 'Y'),
    silver_t AS (
        SELECT ticker, date, g_trend FROM trend_rows JOIN trend_counts USING (ticker)
        WHERE date IS NOT NULL AND dated = dates),
    published AS (
        SELECT ticker, date, price, g_trend AS trend, pricema, trendma AS trend_i FROM {gold('silver_p', 'silver_t')}
        WHERE ticker IN (SELECT ticker FROM status WHERE status = 'ok'))"""


BRONZE_RUN_CTE = run(upload("bronze_prices"), upload("bronze_trends"))

STORED_SERIES_CTE = """
    stored_p AS (
        SELECT ticker, quote_date AS date, max(price) FILTER (isfinite(price)) AS price, count(*) AS price_rows
        FROM stored_prices WHERE quote_date IS NOT NULL GROUP BY ALL),
    stored_t AS (
        SELECT ticker, week_date AS date, max(g_trend) AS g_trend, count(*) AS trend_rows
        FROM stored_trends WHERE week_date IS NOT NULL GROUP BY ALL),
    aligned AS (SELECT * FROM stored_p FULL JOIN stored_t USING (ticker, date))"""

CLOSES_CTE = """
    closes AS (
        SELECT *, price::DOUBLE AS close, row_number() OVER (PARTITION BY ticker ORDER BY date) AS n
        FROM (SELECT ticker, quote_date AS date, max(price) AS price FROM stored_prices
              WHERE quote_date IS NOT NULL AND isfinite(price) AND price > 0 GROUP BY ALL)),
    daily AS (
        SELECT c.ticker, c.date, c.price, c.close / p.close - 1 AS daily_return, ln(c.close / p.close) AS log_return
        FROM closes c JOIN closes p ON p.ticker = c.ticker AND p.date = c.date - 1)"""

READINGS_CTE = """
    readings AS (
        SELECT ticker, week_date AS date, max(g_trend) AS g_trend FROM stored_trends
        WHERE week_date IS NOT NULL AND g_trend IS NOT NULL GROUP BY ALL)"""

VALID_PRICE_FILTER = (
    "coalesce(quote_date IS NOT NULL AND isfinite(price) AND price <> -1, false)"
)

LATEST_UPDATES_CTE = f"""
    newest_p AS (
        SELECT ticker, quote_date AS date, arg_max(price, update_id) AS price, max(update_id) AS update_id,
               arg_max(sent_at, update_id) AS sent_at, count(DISTINCT update_id) AS versions
        FROM price_updates WHERE {VALID_PRICE_FILTER} GROUP BY ALL),
    newest_t AS (
        SELECT ticker, week_date AS date, arg_max(g_trend, update_id) AS g_trend
        FROM trend_updates WHERE week_date IS NOT NULL AND g_trend IS NOT NULL GROUP BY ALL)"""
