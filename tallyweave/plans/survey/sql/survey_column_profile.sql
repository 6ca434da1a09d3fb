-- uses: survey
WITH profile AS (
    SELECT column_name, count(DISTINCT object_key) AS n_files, count(answer) AS n_filled,
        (SELECT count(*) FROM response) - n_filled AS n_null,
        count(DISTINCT answer) AS n_distinct, max(length(answer))::INT AS max_length,
        count(*) FILTER (regexp_full_match(answer, '-?\d{1,14}(\.\d+)?')) AS n_numbers,
        count(*) FILTER (regexp_full_match(answer, '-?\d{1,14}')) AS n_whole
    FROM csv_column LEFT JOIN given_answer USING (object_key, column_name)
    WHERE starts_with(object_key, 'survey/')
    GROUP BY column_name
)
SELECT column_name,
    CASE WHEN n_numbers < n_filled THEN 'text'
        WHEN n_filled > 0 AND n_whole = n_filled AND n_null = 0 THEN 'bigint'
        ELSE 'double' END AS column_type,
    n_files, n_filled, n_null, n_distinct, max_length
FROM profile
