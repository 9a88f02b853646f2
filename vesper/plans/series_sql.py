"""Reference SQL (DuckDB dialect) stating what the sensor-series and market jobs return.

Tests run these over the same Parquet tables, registered as views under their table
names, and compare them with the Spark jobs.
"""

# Good readings (value finite and not the -9999 sentinel), one per (station, variable,
# ts): earliest received_at, then the smaller value.
CLEAN_READINGS_CTE = """
clean AS (
    SELECT station_id, variable, ts, value FROM (
        SELECT *, row_number() OVER (
            PARTITION BY station_id, variable, ts ORDER BY received_at, value
        ) AS rn
        FROM readings
        WHERE value IS NOT NULL AND isfinite(value) AND value <> -9999.0
    ) WHERE rn = 1
),
tavg AS (
    SELECT station_id, ts, value,
           row_number() OVER (PARTITION BY station_id ORDER BY ts) - 1 AS i
    FROM clean WHERE variable = 'tavg'
)
"""

CLEAN_READINGS_SQL = f"""
WITH {CLEAN_READINGS_CTE}
SELECT * FROM clean
"""

# Mean and population std over the 6 readings ending at each reading (full windows).
ROLLING_STATS_SQL = f"""
WITH {CLEAN_READINGS_CTE},
w AS (
    SELECT station_id, ts, i,
           avg(value) OVER s AS mean, stddev_pop(value) OVER s AS std
    FROM tavg
    WINDOW s AS (PARTITION BY station_id ORDER BY ts ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
)
SELECT station_id, ts, mean, std FROM w WHERE i >= 5
"""

# Per-station moments, least-squares slope on the row index, lag-1 autocorrelation and
# the median as the sorted value at round(0.5 (n - 1)), half away from zero.
SERIES_STATS_SQL = f"""
WITH {CLEAN_READINGS_CTE},
m AS (
    SELECT station_id, count(*) AS n, avg(value) AS mean, stddev_pop(value) AS std,
           regr_slope(value, i) AS slope
    FROM tavg GROUP BY station_id HAVING count(*) >= 2
),
lagged AS (
    SELECT t.station_id, t.value - m.mean AS d,
           lead(t.value) OVER (PARTITION BY t.station_id ORDER BY t.i) - m.mean AS d_next
    FROM tavg t JOIN m USING (station_id)
),
ac AS (
    SELECT station_id,
           CASE WHEN sum(d * d) = 0 THEN NULL ELSE sum(d * d_next) / sum(d * d) END AS lag1
    FROM lagged GROUP BY station_id
),
med AS (
    SELECT t.station_id, t.value AS median FROM tavg t JOIN m USING (station_id)
    JOIN (SELECT station_id, value, row_number() OVER (PARTITION BY station_id ORDER BY value) - 1 AS r FROM tavg) s
      ON s.station_id = t.station_id AND s.value = t.value
    WHERE s.r = CAST(round(0.5 * (m.n - 1)) AS BIGINT)
    GROUP BY t.station_id, t.value
)
SELECT m.station_id, m.n, m.mean, m.std, m.slope, ac.lag1, med.median
FROM m JOIN ac USING (station_id) JOIN med USING (station_id)
"""

# Readings whose z-score against the previous up-to-100 readings of their series
# (at least 10, population std > 0) exceeds 3 in magnitude.
ZSCORE_ANOMALIES_SQL = f"""
WITH {CLEAN_READINGS_CTE},
w AS (
    SELECT station_id, variable, ts, value,
           count(value) OVER p AS n, avg(value) OVER p AS mean, stddev_pop(value) OVER p AS std
    FROM clean
    WINDOW p AS (PARTITION BY station_id, variable ORDER BY ts ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING)
)
SELECT station_id, variable, ts, value, (value - mean) / std AS z FROM w
WHERE n >= 10 AND std > 0 AND abs((value - mean) / std) > 3
"""

# Bars once per (symbol, ts) with a close, in time order.
BARS_CTE = """
b AS (
    SELECT symbol, ts, close, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS i
    FROM (SELECT DISTINCT symbol, ts, close FROM bars WHERE close IS NOT NULL)
),
chg AS (
    SELECT *, close - lag(close) OVER (PARTITION BY symbol ORDER BY ts) AS d FROM b
)
"""

# SMA 20 with Bollinger bands (2 population std) and RSI 14 from simple means.
INDICATORS_SQL = f"""
WITH {BARS_CTE},
w AS (
    SELECT symbol, ts, i,
           avg(close) OVER s20 AS sma, stddev_pop(close) OVER s20 AS sd,
           avg(greatest(d, 0)) OVER s14 AS gain, avg(greatest(-d, 0)) OVER s14 AS loss
    FROM chg
    WINDOW s20 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
           s14 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
)
SELECT symbol, ts,
       CASE WHEN i >= 20 THEN sma END AS sma20,
       CASE WHEN i >= 20 THEN sma + 2 * sd END AS upper,
       CASE WHEN i >= 20 THEN sma - 2 * sd END AS lower,
       CASE WHEN i >= 15 THEN (CASE WHEN loss = 0 THEN 100.0 ELSE 100 - 100 / (1 + gain / loss) END) END AS rsi14
FROM w
"""

# Annualised volatility and Sharpe, and historical VaR / CVaR at 95% of bar returns.
RISK_METRICS_SQL = f"""
WITH {BARS_CTE},
r AS (
    SELECT symbol, close / lag(close) OVER (PARTITION BY symbol ORDER BY ts) - 1 AS r FROM b
),
rr AS (SELECT symbol, r FROM r WHERE r IS NOT NULL),
s AS (
    SELECT symbol, count(*) AS n, avg(r) AS mean, stddev_samp(r) AS sd FROM rr GROUP BY symbol
),
ranked AS (
    SELECT symbol, r, row_number() OVER (PARTITION BY symbol ORDER BY r) - 1 AS j FROM rr
),
cut AS (
    SELECT ranked.symbol, ranked.r AS q FROM ranked JOIN s USING (symbol)
    WHERE ranked.j = CAST(floor(0.05 * s.n) AS BIGINT)
)
SELECT s.symbol, s.n, s.sd * sqrt(252) AS volatility,
       CASE WHEN s.sd = 0 THEN NULL ELSE s.mean / s.sd * sqrt(252) END AS sharpe,
       -cut.q AS var95,
       -(SELECT avg(rr.r) FROM rr WHERE rr.symbol = s.symbol AND rr.r <= cut.q) AS cvar95
FROM s JOIN cut USING (symbol)
"""

# Recovered falls from a running peak: the peak bar, the first later bar back at or
# above the peak, the depth to the lowest close between, and the bars elapsed.
DRAWDOWNS_SQL = f"""
WITH {BARS_CTE},
peaks AS (
    SELECT symbol, ts, i, close,
           max(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
    FROM b
),
starts AS (
    -- a peak bar is one at a new running high whose next bar falls below it
    SELECT p.symbol, p.ts AS peak_ts, p.i AS peak_i, p.close AS peak
    FROM peaks p JOIN b nxt ON nxt.symbol = p.symbol AND nxt.i = p.i + 1
    WHERE (p.prev_max IS NULL OR p.close >= p.prev_max) AND nxt.close < p.close
),
rec AS (
    SELECT s.symbol, s.peak_ts, s.peak_i, s.peak,
           (SELECT min(b2.i) FROM b b2 WHERE b2.symbol = s.symbol AND b2.i > s.peak_i AND b2.close >= s.peak) AS rec_i
    FROM starts s
)
SELECT r.symbol, r.peak_ts, e.ts AS recovery_ts,
       (r.peak - (SELECT min(b3.close) FROM b b3 WHERE b3.symbol = r.symbol AND b3.i > r.peak_i AND b3.i < r.rec_i)) / r.peak AS depth,
       r.rec_i - r.peak_i AS bars
FROM rec r JOIN b e ON e.symbol = r.symbol AND e.i = r.rec_i
"""

# EMA of hourly mean temperature, e_1 = x_1, e_t = 0.3 x_t + 0.7 e_{t-1}, in closed form:
# e_t = 0.7^(t-1) x_1 + sum over 2 <= j <= t of 0.3 * 0.7^(t-j) x_j.
EMA_SERIES_SQL = f"""
WITH {CLEAN_READINGS_CTE},
h AS (
    SELECT station_id, date_trunc('hour', ts) AS hour, avg(value) AS value
    FROM clean WHERE variable = 'tavg' GROUP BY 1, 2
),
n AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY hour) AS t FROM h)
SELECT a.station_id, a.hour, a.value,
       sum(CASE WHEN b.t = 1 THEN pow(0.7, a.t - 1) * b.value ELSE 0.3 * pow(0.7, a.t - b.t) * b.value END) AS ema
FROM n a JOIN n b ON a.station_id = b.station_id AND b.t <= a.t AND a.t - b.t < 400
GROUP BY a.station_id, a.hour, a.value
"""

# The three most frequent next event types of each event type, per user by (ts, event_id, event_type),
# nulls first; pairs where either type is null are not counted.
NEXT_EVENT_TYPE_SQL = """
WITH s AS (
    SELECT event_type, lead(event_type) OVER w AS next_type
    FROM events WHERE user_id IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY ts ASC NULLS FIRST, event_id ASC NULLS FIRST, event_type ASC NULLS FIRST)
),
c AS (
    SELECT event_type, next_type, count(*) AS count FROM s
    WHERE event_type IS NOT NULL AND next_type IS NOT NULL GROUP BY 1, 2
),
r AS (SELECT *, row_number() OVER (PARTITION BY event_type ORDER BY count DESC, next_type) AS rank FROM c)
SELECT event_type, CAST(rank AS INTEGER) AS rank, next_type, count FROM r WHERE rank <= 3
"""
