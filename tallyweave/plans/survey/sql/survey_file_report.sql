-- uses: survey
SELECT object_key, any_value(len(h.names))::INT AS n_columns, count(status) AS n_records,
    count(*) FILTER (status = 'blank') AS n_blank,
    count(*) FILTER (status = 'broken') AS n_broken,
    count(*) FILTER (status = 'loaded') AS n_loaded,
    count(*) FILTER (status = 'loaded' AND len(fields) < len(h.names)) AS n_short,
    n_loaded - count(DISTINCT record_text) FILTER (status = 'loaded') AS n_repeated
FROM (SELECT DISTINCT object_key FROM survey_records)
LEFT JOIN csv_header h USING (object_key)
LEFT JOIN judged_record USING (object_key)
GROUP BY object_key
