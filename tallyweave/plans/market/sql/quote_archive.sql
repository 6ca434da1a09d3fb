-- uses: market
SELECT asset_class, year(quote_date)::INT AS quote_year, month(quote_date)::INT AS quote_month,
    count(*) AS n_rows, count(DISTINCT asset_id) AS n_assets, count(price) AS n_priced,
    min(quote_date) AS first_date, max(quote_date) AS last_date, min(price) AS lowest_price,
    max(price) AS highest_price
FROM raw_row GROUP BY ALL
