-- uses: deliveries
WITH header AS (
    SELECT *, CASE WHEN lines[1] = '' THEN [] ELSE string_split(lines[1], ';') END AS names
    FROM delivered_file WHERE kind <> 'ignored'
),
field AS (
    SELECT delivery_id, file_path, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS text
    FROM data_line
),
inferred AS (
    SELECT delivery_id, file_path, column_no,
        CASE WHEN bool_and(regexp_full_match(text, '-?\d{1,14}') AND try_cast(text AS INT) IS NOT NULL)
                THEN 'int'
            WHEN bool_and(regexp_full_match(text, '-?\d{1,14}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(text, '-?\d{1,14}(\.\d+)?')) THEN 'double'
            WHEN bool_and(regexp_full_match(text, '\d{4}-\d\d-\d\d')
                AND try_cast(text AS DATE) IS NOT NULL) THEN 'date' END AS data_type
    FROM field WHERE text <> '' GROUP BY delivery_id, file_path, column_no
)
SELECT delivery_id, file_path, column_no::INT AS column_no,
    ['Nome', 'CPF', if(kind IN ('movement', 'undated'), 'Movimentacao_dia', 'Saldo_Inicial_CC'),
        'data'][column_no] AS expected_name,
    ['string', 'int', 'double', 'string'][column_no] AS expected_type,
    names[column_no] AS actual_name,
    CASE WHEN actual_name IS NOT NULL THEN coalesce(data_type, 'string') END AS actual_type,
    coalesce(actual_name = expected_name AND actual_type = expected_type, false) AS conforms
FROM (SELECT *, unnest(generate_series(1, greatest(4, len(names)))) AS column_no FROM header)
LEFT JOIN inferred USING (delivery_id, file_path, column_no)
