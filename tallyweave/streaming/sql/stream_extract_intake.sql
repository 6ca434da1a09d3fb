-- uses: deliveries
WITH line_count AS (
    SELECT delivery_id, file_path, count(*) FILTER (reject IS NULL) AS good,
        count(*) FILTER (reject <> 'header') AS bad
    FROM checked_line GROUP BY delivery_id, file_path
)
SELECT delivery_id, count(*) AS n_files, count(*) FILTER (has_header) AS n_accepted,
    count(*) FILTER (NOT has_header) AS n_refused, coalesce(sum(good), 0)::BIGINT AS good_lines,
    coalesce(sum(bad), 0)::BIGINT AS bad_lines,
    max(file_date) FILTER (has_header) AS latest_file_date,
    count(DISTINCT kind) FILTER (has_header) = 2 AND n_refused = 0 AS ready
FROM delivered_file LEFT JOIN line_count USING (delivery_id, file_path)
GROUP BY delivery_id
