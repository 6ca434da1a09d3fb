WITH landed AS (
    SELECT delivery_id, 'raw/' || delivery_id || '/' || file_path AS object_key, file_text
    FROM extract_files
),
judged AS (
    SELECT *, regexp_matches(object_key, '/\.{0,2}(/|$)|\x00')
        OR list_max([strlen(part) FOR part IN string_split(object_key, '/')]) > 255
        OR EXISTS (
            SELECT 1 FROM landed other WHERE other.delivery_id = landed.delivery_id
                AND starts_with(other.object_key, landed.object_key || '/')) AS refused
    FROM landed
)
SELECT object_key, if(refused, 'refused', 'restored') AS outcome,
    if(refused, NULL, strlen(file_text)) AS n_bytes, if(refused, NULL, sha256(file_text)) AS sha256
FROM judged
