-- uses: market
WITH stored AS (
    SELECT asset_id AS coin_id, quote_date, price FROM asset_quote WHERE asset_class = 'coin'
),
priced AS (
    SELECT coin_id, quote_date, coalesce(s.price, f.price) AS price
    FROM stored s FULL JOIN fetched_quote f USING (coin_id, quote_date)
)
SELECT coin_id, date_trunc('month', quote_date)::DATE AS month_start, count(*) AS n_days,
    arg_min(price, quote_date) AS first_price, arg_max(price, quote_date) AS last_price,
    min(price) AS lowest_price, max(price) AS highest_price
FROM priced GROUP BY coin_id, month_start
