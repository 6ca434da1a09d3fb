-- uses: deliveries
SELECT 'raw/' || delivery_id || '/' || file_path AS object_key, strlen(file_text) AS n_bytes,
    sha256(file_text) AS sha256
FROM extract_files
