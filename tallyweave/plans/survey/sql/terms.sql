-- Terms of the survey files: parsed records, and the answers of the loaded ones by column name.
csv_record AS (
    SELECT *,
        CASE WHEN regexp_full_match(record_text || ',', '(("([^"]|"")*"|[^",\r\n]*),)+') THEN [
            if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS fields
    FROM survey_records
),
csv_header AS (
    SELECT object_key, fields AS names FROM csv_record
    WHERE record_no = 0 AND record_text <> '' AND fields IS NOT NULL
),
csv_column AS (
    SELECT object_key, column_name, min(column_no)::INT AS column_no
    FROM (
        SELECT object_key, unnest(names) AS column_name, generate_subscripts(names, 1) AS column_no
        FROM csv_header
    )
    GROUP BY object_key, column_name
),
judged_record AS (
    SELECT *,
        CASE WHEN record_text = '' THEN 'blank'
            WHEN fields IS NULL OR names IS NULL OR len(fields) > len(names) THEN 'broken'
            ELSE 'loaded' END AS status
    FROM csv_record LEFT JOIN csv_header USING (object_key) WHERE record_no <> 0
),
loaded_record AS (SELECT * FROM judged_record WHERE status = 'loaded'),
given_answer AS (
    SELECT object_key, record_no, column_name, fields[column_no] AS answer
    FROM loaded_record JOIN csv_column USING (object_key)
    -- The texts that stand for no answer.
    WHERE answer NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN',
        '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
),
response AS (
    SELECT object_key, record_no,
        map_from_entries(list((column_name, answer) ORDER BY column_name)
            FILTER (answer IS NOT NULL)) AS texts,
        map_from_entries(list((column_name, try_cast(answer AS DOUBLE)))
            FILTER (regexp_full_match(answer, '-?\d{1,14}(\.\d+)?'))) AS numbers,
        map_from_entries(list((column_name, try_cast(answer AS BIGINT)))
            FILTER (regexp_full_match(answer, '-?\d{1,14}'))) AS wholes
    FROM loaded_record LEFT JOIN given_answer USING (object_key, record_no)
    WHERE starts_with(object_key, 'survey/')
    GROUP BY object_key, record_no
)
