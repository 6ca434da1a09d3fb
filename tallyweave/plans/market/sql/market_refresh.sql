-- uses: market
WITH added AS (
    SELECT * FROM missing_pair
    INTERSECT
    (SELECT 'stock', symbol, quote_date FROM scraped_quote
        UNION SELECT 'coin', coin_id, quote_date FROM fetched_quote)
),
priced AS (
    SELECT asset_class, asset_id, min(quote_date) AS first_priced, max(quote_date) AS last_priced
    FROM (SELECT asset_class, asset_id, quote_date FROM asset_quote UNION ALL SELECT * FROM added)
    GROUP BY ALL
),
counted AS (
    SELECT *,
        (SELECT count(*) FROM due_day d WHERE d.asset_class = l.asset_class) AS n_due,
        (SELECT count(*) FROM missing_pair m
            WHERE m.asset_class = l.asset_class AND m.asset_id = l.asset_id) AS n_lacking,
        (SELECT count(*) FROM added a
            WHERE a.asset_class = l.asset_class AND a.asset_id = l.asset_id) AS added_days
    FROM listed_asset l
)
SELECT asset_class, asset_id, n_due - n_lacking AS stored_days, added_days,
    n_lacking - added_days AS missing_days,
    (SELECT count(*) FROM market_days WHERE cal_date >= first_priced) AS gold_days, last_priced
FROM counted LEFT JOIN priced USING (asset_class, asset_id)
