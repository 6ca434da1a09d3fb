-- Terms of the market jobs: listings, RAW rows, standing quotes and fetched history.
listing_line AS (
    SELECT * REPLACE (trim(symbol, ' ') AS symbol),
        [nullif(regexp_extract(regexp_replace(t, '[$,% ]', '', 'g'), '^-?\d{1,14}(\.\d+)?$'), '')
            FOR t IN [market_cap, last_sale, pct_change, ipo_year]] AS figures,
        figures[1]::DECIMAL(38, 20) AS cap
    FROM stock_listings WHERE trim(symbol, ' ') <> ''
),
download AS (
    SELECT file_name, row_number() OVER (ORDER BY max(modified_at), file_name) AS place
    FROM stock_listings GROUP BY file_name
),
newest_line AS (
    SELECT * FROM listing_line WHERE file_name = (SELECT arg_max(file_name, place) FROM download)
),
capped_entry AS (SELECT * FROM coin_listings WHERE market_cap > 0 AND isfinite(market_cap)),
newest_entry AS (
    SELECT * FROM capped_entry WHERE polled_at = (SELECT max(polled_at) FROM coin_listings)
),
listed_asset AS (
    SELECT 'stock' AS asset_class, symbol AS asset_id FROM newest_line WHERE cap >= 10000000000
    UNION
    SELECT 'coin', coin_id FROM newest_entry
),
due_day AS (
    SELECT 'stock' AS asset_class, cal_date AS quote_date FROM market_days WHERE is_trading
    UNION ALL
    SELECT 'coin', cal_date FROM market_days
),
raw_row AS (
    SELECT 'stock' AS asset_class, symbol AS asset_id, quote_date, close_price::DOUBLE AS price,
        loaded_at, row_id
    FROM stock_quotes
    UNION ALL
    SELECT 'coin', coin_id, quote_date, if(isfinite(price), price, NULL), loaded_at, row_id
    FROM coin_quotes
),
missing_pair AS (
    SELECT * FROM listed_asset JOIN due_day USING (asset_class)
    ANTI JOIN raw_row USING (asset_class, asset_id, quote_date)
),
asset_quote AS (
    SELECT asset_class, asset_id, quote_date, price,
        price / lag(price) OVER (PARTITION BY asset_class, asset_id ORDER BY quote_date) - 1
            AS daily_return
    FROM (
        SELECT * FROM raw_row WHERE price > 0
        QUALIFY row_number() OVER (
            PARTITION BY asset_class, asset_id, quote_date ORDER BY loaded_at DESC, row_id DESC) = 1
    )
),
usable_scrape AS (
    SELECT symbol, try_strptime(date_text, '%m/%d/%Y')::DATE AS quote_date,
        try_cast(figures[1] AS DECIMAL(18, 4)) AS open_price,
        try_cast(figures[2] AS DECIMAL(18, 4)) AS high_price,
        try_cast(figures[3] AS DECIMAL(18, 4)) AS low_price,
        try_cast(figures[4] AS DECIMAL(18, 4)) AS close_price,
        if(contains(figures[5], '.'), NULL, figures[5])::BIGINT AS volume, fetched_at, line_id
    FROM (
        SELECT *,
            [nullif(regexp_extract(regexp_replace(t, '[$,% ]', '', 'g'), '^-?\d{1,14}(\.\d+)?$'), '')
                FOR t IN [open_text, high_text, low_text, close_text, volume_text]] AS figures
        FROM stock_scrapes
    )
    WHERE regexp_full_match(date_text, '\d\d/\d\d/\d{4}') AND quote_date IS NOT NULL
        AND figures[4]::DOUBLE > 0
),
scraped_quote AS (
    SELECT * FROM usable_scrape
    QUALIFY row_number()
        OVER (PARTITION BY symbol, quote_date ORDER BY fetched_at DESC, line_id DESC) = 1
),
response_list AS (
    SELECT response_id, coin_id, fetched_at, name, json_extract(document, '$.' || name) AS entries
    FROM (
        SELECT *, if(json_valid(body), body, NULL) AS document,
            unnest(['prices', 'market_caps', 'total_volumes']) AS name
        FROM coin_charts WHERE http_status = 200
    )
    WHERE json_type(document) = 'OBJECT'
),
response_entry AS (
    SELECT * EXCLUDE (entries), unnest(json_extract(entries, '$[*]')) AS entry,
        generate_subscripts(json_extract(entries, '$[*]'), 1) AS place
    FROM response_list
),
misshapen_response AS (
    SELECT response_id FROM response_list WHERE json_type(entries) NOT IN ('ARRAY', 'NULL')
    UNION
    SELECT response_id FROM response_entry
    WHERE NOT regexp_full_match(coalesce(entry::VARCHAR, ''), '\[-?\d+,(null|[-+.\deE]+)\]')
),
chart_point AS (
    SELECT * EXCLUDE (entry), epoch_ms(try_cast(entry ->> 0 AS BIGINT)) AS point_at,
        if(isfinite(try_cast(entry ->> 1 AS DOUBLE)), try_cast(entry ->> 1 AS DOUBLE), NULL) AS value
    FROM response_entry ANTI JOIN misshapen_response USING (response_id)
),
fetched_quote AS (
    SELECT coin_id, point_at::DATE AS quote_date,
        arg_max(value, (point_at, place)) FILTER (name = 'prices') AS price,
        arg_max(value, (point_at, place)) FILTER (name = 'market_caps') AS market_cap,
        arg_max(value, (point_at, place)) FILTER (name = 'total_volumes') AS total_volume,
        response_id
    FROM chart_point WHERE value > 0
    GROUP BY coin_id, quote_date, response_id, fetched_at HAVING price IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY coin_id, quote_date ORDER BY fetched_at DESC, response_id DESC) = 1
)
