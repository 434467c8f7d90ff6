"""DuckDB reference queries defining the expected output of each report. Approximate reports have no query."""

from quotelake.sql import CLOSES_CTE, READINGS_CTE, STORED_SERIES_CTE, gold

_BY_DATE = "PARTITION BY ticker ORDER BY date"


def _pearson(x: str, y: str) -> str:
    return f"CASE WHEN count(*) >= 3 AND min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"


CALENDAR_DAILY_PRICES = f"""
    WITH {CLOSES_CTE},
    days AS (
        SELECT DISTINCT ticker, date FROM (
            SELECT ticker, date + unnest(range(11))::INTEGER AS date, last_date
            FROM (SELECT *, max(date) OVER (PARTITION BY ticker) AS last_date FROM closes))
        WHERE date <= last_date)
    SELECT d.ticker, d.date, price, (d.date - c.date)::INTEGER AS age_days,
           avg(close) OVER (PARTITION BY d.ticker ORDER BY d.date RANGE INTERVAL 13 DAYS PRECEDING) AS ma_14d
    FROM days d ASOF JOIN closes c ON c.ticker = d.ticker AND c.date <= d.date"""

TREND_LINEAR_INTERPOLATION = f"""
    WITH {CLOSES_CTE}, {READINGS_CTE}
    SELECT c.ticker, c.date, a.date AS before_date, b.date AS after_date,
           CASE WHEN a.date = c.date THEN a.g_trend::DOUBLE
                ELSE a.g_trend + (b.g_trend::DOUBLE - a.g_trend) * (c.date - a.date) / (b.date - a.date) END AS interest
    FROM closes c
    ASOF LEFT JOIN readings a ON a.ticker = c.ticker AND a.date <= c.date
    ASOF LEFT JOIN readings b ON b.ticker = c.ticker AND b.date >= c.date"""

TREND_ASOF_PRICES = f"""
    WITH {CLOSES_CTE}, {READINGS_CTE}
    SELECT c.ticker, c.date, price, r.date AS trend_date, g_trend, (c.date - r.date)::INTEGER AS age_days
    FROM closes c ASOF LEFT JOIN readings r ON r.ticker = c.ticker AND r.date < c.date"""

WEEKLY_PRICE_INTEREST = f"""
    WITH {CLOSES_CTE}, {READINGS_CTE}
    SELECT r.ticker, r.date AS week_date, g_trend, count(price) AS closes, arg_min(price, c.date) AS first_price,
           arg_max(price, c.date) AS last_price, min(price) AS low_price, max(price) AS high_price,
           avg(close) AS mean_price
    FROM readings r LEFT JOIN closes c ON c.ticker = r.ticker AND c.date BETWEEN r.date - 6 AND r.date GROUP BY ALL"""

_PRICE_CHANGE_COLUMNS = ", ".join(
    f"arg_max(close, date) / arg_max(close, date) FILTER (last_date - date >= {days}) - 1 AS change_{days}d"
    for days in (7, 30, 365)
)

LATEST_SNAPSHOT = f"""
    WITH {CLOSES_CTE}, {READINGS_CTE}
    SELECT * FROM (
        SELECT ticker, last_date, arg_max(price, date) AS price, {_PRICE_CHANGE_COLUMNS},
               min(price) FILTER (last_date - date < 365) AS low_365d,
               max(price) FILTER (last_date - date < 365) AS high_365d
        FROM (SELECT *, max(date) OVER (PARTITION BY ticker) AS last_date FROM closes) GROUP BY ticker, last_date)
    LEFT JOIN (SELECT ticker, arg_max(g_trend, date) AS g_trend FROM readings GROUP BY ticker) USING (ticker)"""

ROLLING_VOLATILITY = f"""
    WITH {CLOSES_CTE}
    SELECT ticker, date, log_return, count(*) OVER w AS return_count,
           stddev_samp(log_return) OVER w * sqrt(365) AS volatility
    FROM daily WINDOW w AS ({_BY_DATE} RANGE INTERVAL 29 DAYS PRECEDING)"""

_MONTH_ENDS_CTE = """
    month_ends AS (
        SELECT ticker, date_trunc('month', date)::DATE AS month, arg_max(close, date) AS close
        FROM closes GROUP BY ALL)"""

_MONTHLY_RETURN_COLUMNS = ", ".join(
    f"max(m.close / p.close - 1) FILTER (month(m.month) = {month}) AS m{month:02d}"
    for month in range(1, 13)
)

MONTHLY_RETURN_PIVOT = f"""
    WITH {CLOSES_CTE}, {_MONTH_ENDS_CTE}
    SELECT m.ticker, year(m.month)::INTEGER AS year, {_MONTHLY_RETURN_COLUMNS}
    FROM month_ends m LEFT JOIN month_ends p ON p.ticker = m.ticker AND p.month = m.month - INTERVAL 1 MONTH
    GROUP BY ALL"""

MAX_DRAWDOWN = f"""
    WITH {CLOSES_CTE},
    troughs AS (
        SELECT * FROM (SELECT *, max(close) OVER ({_BY_DATE}) AS peak FROM closes)
        QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY close / peak, date) = 1)
    SELECT t.ticker, 1 - t.close / peak AS depth,
           max(c.date) FILTER (t.close < peak AND c.date < t.date AND c.close = peak) AS peak_date,
           max(t.date) FILTER (t.close < peak) AS trough_date,
           min(c.date) FILTER (t.close < peak AND c.date > t.date AND c.close >= peak) AS recovery_date
    FROM troughs t JOIN closes c USING (ticker) GROUP BY ALL"""

VALUE_AT_RISK = f"""
    WITH {CLOSES_CTE}
    SELECT ticker, tail_pct, len(sorted) AS return_count, sorted[k] AS var_return, list_avg(sorted[1:k]) AS shortfall
    FROM (SELECT *, (len(sorted) * tail_pct + 99) // 100 AS k
          FROM (SELECT ticker, list(daily_return ORDER BY daily_return) AS sorted, unnest([1, 5]) AS tail_pct
                FROM daily GROUP BY ticker))"""

_MOVING_AVERAGE_CTE = f"""
    averaged AS (
        SELECT *, CASE WHEN n >= 14 THEN avg(close) OVER ({_BY_DATE} ROWS 13 PRECEDING) END AS ma FROM closes)"""

MA_CROSSOVERS = f"""
    WITH {CLOSES_CTE}, {_MOVING_AVERAGE_CTE}
    SELECT ticker, date, CASE WHEN close > ma THEN 'up' ELSE 'down' END AS direction, price, ma
    FROM averaged WHERE close <> ma QUALIFY (close > ma) <> lag(close > ma) OVER ({_BY_DATE})"""

MA_STRATEGY_BACKTEST = f"""
    WITH {CLOSES_CTE},
    steps AS (
        SELECT *, lead(close) OVER w / close AS step,
               step IS NOT NULL AND n >= ma_rows AND close > avg(close) OVER (w ROWS ma_rows - 1 PRECEDING) AS held
        FROM (SELECT *, unnest([7, 14, 28, 56]) AS ma_rows FROM closes)
        WINDOW w AS (PARTITION BY ticker, ma_rows ORDER BY date))
    SELECT ticker, ma_rows, count(*) FILTER (held) AS held_steps, count(*) FILTER (held AND NOT was_held) AS entries,
           coalesce(product(step) FILTER (held), 1) AS growth,
           arg_max(close, date) / arg_min(close, date) AS hold_growth
    FROM (SELECT *, lag(held, 1, false) OVER (PARTITION BY ticker, ma_rows ORDER BY date) AS was_held FROM steps)
    GROUP BY ALL"""

EXPONENTIAL_AVERAGES = f"""
    WITH RECURSIVE {CLOSES_CTE},
    levels(ticker, n, date, ema_12, ema_26, signal) AS (
        SELECT ticker, n, date, close, close, 1.0::DOUBLE FROM closes WHERE n = 1
        UNION ALL
        SELECT c.ticker, c.n, c.date, ema_12 + (close - ema_12) * 2 / 13 AS fast,
               ema_26 + (close - ema_26) * 2 / 27 AS slow, signal + (fast / slow - signal) * 2 / 10
        FROM levels l JOIN closes c ON c.ticker = l.ticker AND c.n = l.n + 1)
    SELECT ticker, date, ema_12, ema_26, ema_12 / ema_26 AS ratio, signal FROM levels"""

RELATIVE_STRENGTH = f"""
    WITH RECURSIVE {CLOSES_CTE},
    moves AS MATERIALIZED (
        SELECT ticker, n, date, greatest(move, 0) AS gain, greatest(-move, 0) AS loss
        FROM (SELECT *, close - lag(close) OVER ({_BY_DATE}) AS move FROM closes) WHERE n > 1),
    levels(ticker, n, date, avg_gain, avg_loss) AS (
        SELECT ticker, max(n), max(date), avg(gain), avg(loss)
        FROM moves WHERE n <= 15 GROUP BY ticker HAVING max(n) = 15
        UNION ALL
        SELECT m.ticker, m.n, m.date, (13 * avg_gain + gain) / 14, (13 * avg_loss + loss) / 14
        FROM levels l JOIN moves m ON m.ticker = l.ticker AND m.n = l.n + 1)
    SELECT ticker, date, avg_gain, avg_loss,
           CASE WHEN avg_gain + avg_loss = 0 THEN 50 ELSE 100 * avg_gain / (avg_gain + avg_loss) END AS rsi
    FROM levels"""

TRAILING_STOP_TRADES = f"""
    WITH RECURSIVE {CLOSES_CTE}, {_MOVING_AVERAGE_CTE},
    days(ticker, n, date, price, entry_date, entry_price, peak, sold) AS (
        SELECT ticker, n, date, price, NULL::DATE, NULL::FLOAT, NULL::DOUBLE, false FROM closes WHERE n = 1
        UNION ALL
        SELECT c.ticker, c.n, c.date, c.price,
               CASE WHEN holding THEN entry_date WHEN close > ma THEN c.date END,
               CASE WHEN holding THEN entry_price ELSE c.price END,
               CASE WHEN holding THEN greatest(peak, close) ELSE close END,
               holding AND 10 * close <= 9 * peak
        FROM (SELECT *, entry_date IS NOT NULL AND NOT sold AS holding FROM days) d
        JOIN averaged c ON c.ticker = d.ticker AND c.n = d.n + 1)
    SELECT ticker, entry_date, entry_price, max(date) FILTER (sold) AS exit_date,
           max(price) FILTER (sold) AS exit_price, max(price::DOUBLE) FILTER (sold) / entry_price AS growth
    FROM days WHERE entry_date IS NOT NULL GROUP BY ticker, entry_date, entry_price"""

TOP_MOVERS = f"""
    WITH {CLOSES_CTE}
    SELECT date, CASE WHEN daily_return > 0 THEN 'gainer' ELSE 'loser' END AS side,
           (row_number() OVER (PARTITION BY date, side ORDER BY abs(daily_return) DESC, ticker))::INTEGER AS place,
           ticker, price, daily_return
    FROM daily WHERE daily_return <> 0 QUALIFY place <= 10"""

MARKET_INDEX = f"""
    WITH {CLOSES_CTE}
    SELECT *, 100 * product(1 + median_return) OVER (ORDER BY date) AS index_level
    FROM (SELECT date, count(*) AS tickers, count(*) FILTER (daily_return > 0) AS advancers,
                 count(*) FILTER (daily_return < 0) AS decliners, median(daily_return) AS median_return
          FROM daily GROUP BY date)"""

MARKET_BETA = f"""
    WITH {CLOSES_CTE}
    SELECT ticker, return_count, CASE WHEN correlation IS NOT NULL THEN beta END AS beta,
           CASE WHEN correlation IS NOT NULL THEN alpha END AS alpha, correlation
    FROM (SELECT ticker, count(*) AS return_count, regr_slope(log_return, market) AS beta,
                 regr_intercept(log_return, market) AS alpha, {_pearson('log_return', 'market')} AS correlation
          FROM (SELECT *, median(log_return) OVER (PARTITION BY date) AS market FROM daily) GROUP BY ticker)"""

RETURN_CUBE = f"""
    WITH {CLOSES_CTE}
    SELECT coalesce(y, 0)::INTEGER AS year, coalesce(m, 0)::INTEGER AS month, coalesce(d, 0)::INTEGER AS weekday,
           count(*) AS return_count, count(DISTINCT ticker) AS tickers, avg((log_return > 0)::INTEGER) AS up_share,
           avg(abs(log_return)) AS mean_abs_return
    FROM (SELECT *, year(date) AS y, month(date) AS m, isodow(date) AS d FROM daily)
    GROUP BY CUBE (y, m, d) HAVING count(*) > 0"""

LISTING_SURVIVAL = f"""
    WITH {CLOSES_CTE}, {_MONTH_ENDS_CTE},
    listings AS (
        SELECT ticker, date_trunc('month', date)::DATE AS cohort, close AS first_close,
               count(*) OVER (PARTITION BY cohort) AS cohort_size
        FROM closes WHERE n = 1)
    SELECT cohort, date_diff('month', cohort, month)::INTEGER AS age_months, cohort_size, count(*) AS active,
           median(close / first_close) AS median_growth
    FROM month_ends JOIN listings USING (ticker) GROUP BY ALL"""

PRICE_INTEREST_CORRELATION = f"""
    WITH {STORED_SERIES_CTE}
    SELECT ticker, year(date)::INTEGER AS year, count(*) AS row_count, avg(pricema) AS mean_pricema,
           avg(trendma) AS mean_trendma, {_pearson('pricema', 'trendma')} AS correlation
    FROM {gold('stored_p', 'stored_t')} WHERE pricema IS NOT NULL AND trendma IS NOT NULL GROUP BY ALL"""

INTEREST_LEAD_LAG = f"""
    WITH {CLOSES_CTE}, {READINGS_CTE},
    changes AS (
        SELECT r.ticker, r.date, ln(r.g_trend::DOUBLE / p.g_trend) AS x, unnest(range(-4, 5))::INTEGER AS lag_weeks
        FROM readings r JOIN readings p ON p.ticker = r.ticker AND p.date = r.date - 7
        WHERE r.g_trend > 0 AND p.g_trend > 0),
    weekly AS (
        SELECT c.ticker, c.date, ln(c.close / p.close) AS y
        FROM closes c JOIN closes p ON p.ticker = c.ticker AND p.date = c.date - 7)
    SELECT c.ticker, lag_weeks, count(*) AS pairs, {_pearson('x', 'y')} AS correlation
    FROM changes c JOIN weekly w ON w.ticker = c.ticker AND w.date = c.date + 7 * lag_weeks GROUP BY ALL"""

INTEREST_SPIKE_STUDY = f"""
    WITH {CLOSES_CTE}, {READINGS_CTE},
    spikes AS (
        SELECT ticker, date FROM readings WINDOW w AS ({_BY_DATE} ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
        QUALIFY g_trend > 0 AND count(*) OVER w = 8 AND g_trend >= 2 * avg(g_trend) OVER w)
    SELECT (c.date - s.date)::INTEGER AS offset_days, count(*) AS spikes,
           avg((c.close / s.close > 1)::INTEGER) AS up_share, median(c.close / s.close) AS median_growth
    FROM (FROM spikes JOIN closes USING (ticker, date)) s
    JOIN closes c ON c.ticker = s.ticker AND c.date BETWEEN s.date - 14 AND s.date + 28 GROUP BY ALL"""

INTEREST_QUINTILE_RETURNS = f"""
    WITH {CLOSES_CTE}, {READINGS_CTE},
    members AS (
        SELECT r.date AS week_date, b.close / a.close AS growth,
               row_number() OVER (PARTITION BY r.date ORDER BY r.g_trend::DOUBLE / p.g_trend, r.ticker) AS place,
               count(*) OVER (PARTITION BY r.date) AS size
        FROM readings r JOIN readings p ON p.ticker = r.ticker AND p.date = r.date - 7 AND p.g_trend > 0
        JOIN closes a ON a.ticker = r.ticker AND a.date = r.date
        JOIN closes b ON b.ticker = r.ticker AND b.date = r.date + 7)
    SELECT week_date, (5 * (place - 1) // size + 1)::INTEGER AS quintile, count(*) AS tickers,
           median(growth) AS median_growth
    FROM members GROUP BY ALL"""
