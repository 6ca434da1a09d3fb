-- uses: deliveries
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY delivery_id, kind, file_date) AS copies FROM delivered_file
),
finding AS (
    SELECT delivery_id, count(*) AS n_files, count(*) FILTER (kind <> 'ignored') AS n_extracts,
        min(file_path) FILTER (kind = 'undated') AS undated,
        min(file_path) FILTER (NOT has_header) AS headless,
        count(*) FILTER (kind = 'opening') AS openings,
        min(file_path) FILTER (copies > 1 AND kind IN ('opening', 'movement')) AS repeated
    FROM counted GROUP BY delivery_id
)
SELECT delivery_id, n_files, n_extracts,
    CASE WHEN n_extracts < 2 THEN 'too_few_files' WHEN undated IS NOT NULL THEN 'bad_name'
        WHEN headless IS NOT NULL THEN 'bad_header' WHEN openings = 0 THEN 'no_opening'
        WHEN repeated IS NOT NULL THEN 'repeated_file' ELSE 'ok' END AS verdict,
    CASE verdict WHEN 'bad_name' THEN undated WHEN 'bad_header' THEN headless
        WHEN 'repeated_file' THEN repeated END AS culprit
FROM finding
