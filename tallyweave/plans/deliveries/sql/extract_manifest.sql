-- uses: deliveries
SELECT delivery_id, file_path, kind, file_date, merge_rank,
    merge_rank IS NOT NULL
        AND file_path < max(file_path) OVER (PARTITION BY delivery_id, merge_rank) AS replaced
FROM (
    SELECT *,
        CASE kind WHEN 'opening' THEN 0
            WHEN 'movement' THEN dense_rank() OVER (PARTITION BY delivery_id, kind ORDER BY file_date)
        END::INT AS merge_rank
    FROM delivered_file
)
