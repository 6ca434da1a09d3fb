-- uses: market
SELECT f.*
FROM fetched_quote f
JOIN missing_pair m ON asset_class = 'coin' AND asset_id = coin_id AND m.quote_date = f.quote_date
