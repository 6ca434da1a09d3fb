-- uses: deliveries
WITH spanned AS (
    SELECT delivery_id, list(file_date) AS sent,
        unnest(generate_series(min(file_date), max(file_date), INTERVAL 1 DAY))::DATE AS missing_day
    FROM delivered_file WHERE kind = 'movement' GROUP BY delivery_id
)
SELECT delivery_id, missing_day,
    list_max([d FOR d IN sent IF d < missing_day]) AS previous_file_date,
    list_min([d FOR d IN sent IF d > missing_day]) AS next_file_date
FROM spanned WHERE NOT list_contains(sent, missing_day)
