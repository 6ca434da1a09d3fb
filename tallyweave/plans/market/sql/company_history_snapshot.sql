-- uses: market
WITH timed AS (
    SELECT place, max(modified_at) AS seen_at
    FROM stock_listings JOIN download USING (file_name) GROUP BY place
),
state AS (
    SELECT symbol, place, company, country, sector FROM listing_line JOIN download USING (file_name)
    QUALIFY row_number() OVER (PARTITION BY symbol, place ORDER BY line_id DESC) = 1
),
run AS (
    SELECT symbol, company, country, sector, min(place) AS first_place, max(place) AS last_place
    FROM (
        SELECT *, place - row_number()
            OVER (PARTITION BY symbol, company, country, sector ORDER BY place) AS island
        FROM state
    )
    GROUP BY symbol, company, country, sector, island
)
SELECT run.symbol, row_number() OVER (PARTITION BY run.symbol ORDER BY first_place)::INT AS version_no,
    run.company, run.country, run.sector, opened.seen_at AS valid_from, closed.seen_at AS valid_to,
    CASE WHEN later.symbol IS NOT NULL THEN 'changed' WHEN closed.place > 0 THEN 'absent' END
        AS ended_by
FROM run JOIN timed opened ON opened.place = first_place
LEFT JOIN timed closed ON closed.place = last_place + 1
LEFT JOIN state later ON later.symbol = run.symbol AND later.place = last_place + 1
