-- uses: market
WITH tested AS (
    SELECT asset_id AS coin_id, count(*) AS n_rows, count(DISTINCT quote_date) AS n_days,
        count(DISTINCT quote_date) FILTER (prices > 1) AS conflicting_days,
        count(*) FILTER (price IS NULL OR price <= 0) AS bad_price,
        count(*) FILTER (cal_date IS NULL) AS off_calendar, max(quote_date) AS last_date
    FROM (
        SELECT *, count(DISTINCT price) OVER (PARTITION BY asset_id, quote_date) AS prices
        FROM raw_row LEFT JOIN market_days ON cal_date = quote_date WHERE asset_class = 'coin'
    )
    GROUP BY asset_id
),
capped AS (
    SELECT coin_id,
        count(*) FILTER (market_cap IS NULL OR market_cap <= 0 OR NOT isfinite(market_cap)) AS bad_cap
    FROM coin_quotes GROUP BY coin_id
)
SELECT coin_id, n_rows, n_days, conflicting_days, bad_price, bad_cap, off_calendar, last_date,
    (SELECT count(*) FROM market_days WHERE cal_date > last_date) AS days_behind
FROM tested JOIN capped USING (coin_id)
