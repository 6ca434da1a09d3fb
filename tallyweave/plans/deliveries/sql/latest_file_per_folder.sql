-- uses: deliveries
SELECT delivery_id, folder, file_path, modified_at, strlen(file_text) AS n_bytes,
    count(*) OVER (PARTITION BY delivery_id, folder) AS n_files
FROM (SELECT *, regexp_replace(file_path, '/?[^/]*$', '') AS folder FROM extract_files)
QUALIFY row_number()
    OVER (PARTITION BY delivery_id, folder ORDER BY modified_at DESC, file_path DESC) = 1
