-- uses: market
SELECT asset_id AS coin_id, min(quote_date) AS from_date, max(quote_date) AS to_date,
    count(*) AS n_days
FROM (
    SELECT *, quote_date - row_number() OVER (PARTITION BY asset_id ORDER BY quote_date)::INT AS run
    FROM missing_pair WHERE asset_class = 'coin'
)
GROUP BY asset_id, run
