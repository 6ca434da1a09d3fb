-- uses: market
SELECT s.* EXCLUDE (line_id)
FROM scraped_quote s
JOIN missing_pair m ON asset_class = 'stock' AND asset_id = symbol AND m.quote_date = s.quote_date
