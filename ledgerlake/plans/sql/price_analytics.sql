-- uses: silver_market_prices
-- Daily bars (lowest open, highest close) with seven-row frames, rank and lag.
WITH d AS (
    SELECT ticker, CAST(fetched_at AS DATE) AS price_date,
           min(open_price) AS day_open, max(high_price) AS day_high,
           min(low_price) AS day_low, max(close_price) AS day_close,
           sum(volume) AS day_volume, count(*) AS snapshot_count
    FROM silver_market_prices GROUP BY 1, 2
), f AS (
    SELECT d.*,
           CAST(sum(day_close) OVER w * 10000 AS HUGEINT) AS cs, count(day_close) OVER w AS cn,
           sum(day_volume) OVER w AS vs, count(day_volume) OVER w AS vn,
           lag(day_close) OVER (PARTITION BY ticker ORDER BY price_date) AS prev_day_close,
           rank() OVER (PARTITION BY price_date ORDER BY day_volume DESC NULLS LAST) AS volume_rank_today,
           CAST((day_close - day_open) * 10000 AS HUGEINT) AS rn_, CAST(day_open * 10000 AS HUGEINT) AS rd_
    FROM d
    WINDOW w AS (PARTITION BY ticker ORDER BY price_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT ticker, price_date, day_open, day_high, day_low, day_close,
       CAST(day_volume AS BIGINT) AS day_volume, CAST(snapshot_count AS BIGINT) AS snapshot_count,
       CAST(ROUND(day_high - day_low, 4) AS DECIMAL(18,4)) AS daily_range,
       CASE WHEN rd_ <> 0 THEN CAST(CAST(sign(rn_) * sign(rd_) * ((2 * abs(rn_) * 10000 + abs(rd_)) // (2 * abs(rd_)))
                                         AS DECIMAL(38,0)) * CAST('0.01' AS DECIMAL(3,2)) AS DECIMAL(38,2)) END AS daily_return_pct,
       CAST(CAST(sign(cs) * ((2 * abs(cs) + cn) // (2 * cn)) AS DECIMAL(38,0))
            * CAST('0.0001' AS DECIMAL(4,4)) AS DECIMAL(18,4)) AS close_7day_avg,
       CAST(sign(vs) * ((2 * abs(CAST(vs AS HUGEINT)) + vn) // (2 * vn)) AS DECIMAL(38,0)) AS volume_7day_avg,
       CASE WHEN day_close * cn > cs * CAST('0.0001' AS DECIMAL(4,4)) THEN 'ABOVE_AVG' ELSE 'BELOW_AVG' END AS vs_7day_avg,
       CAST(volume_rank_today AS INTEGER) AS volume_rank_today,
       prev_day_close,
       CAST(ROUND(day_close - prev_day_close, 4) AS DECIMAL(18,4)) AS day_over_day_change
FROM f
