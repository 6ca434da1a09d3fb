-- Terms of branch deliveries: classified files and the checked lines of their extracts.
named_file AS (
    SELECT *, string_split(file_path, '/')[-1] AS base_name,
        regexp_split_to_array(file_text, '\r?\n') AS lines,
        try_strptime(regexp_extract(file_path, 'movimentacao[^/]*_(\d\d_\d\d_\d{4})\.txt$', 1),
            '%d_%m_%Y')::DATE AS named_date
    FROM extract_files
),
delivered_file AS (
    SELECT delivery_id, file_path, lines,
        CASE WHEN NOT regexp_full_match(file_path, '[^/]+/[^/]+\.txt') THEN 'ignored'
            WHEN base_name = 'tabela_saldo_inicial.txt' THEN 'opening'
            WHEN named_date IS NOT NULL THEN 'movement'
            WHEN contains(base_name, 'movimentacao') THEN 'undated'
            ELSE 'other' END AS kind,
        CASE WHEN kind = 'movement' THEN named_date END AS file_date,
        lines[1] = CASE kind WHEN 'opening' THEN 'Nome;CPF;Saldo_Inicial_CC;data'
            WHEN 'movement' THEN 'Nome;CPF;Movimentacao_dia;data' END AS has_header
    FROM named_file
),
data_line AS (
    SELECT *, string_split(line, ';') AS fields
    FROM (
        SELECT * EXCLUDE (lines), generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
        FROM delivered_file
    )
    WHERE line_no > 1 AND line <> ''
),
checked_line AS (
    SELECT delivery_id, file_path, line_no, kind, file_date, nullif(fields[1], '') AS nome,
        try_cast(fields[2] AS BIGINT) AS cpf, try_cast(fields[3] AS DECIMAL(16, 2)) AS amount,
        try_strptime(fields[4], '%d/%m/%Y')::DATE AS ledger_day,
        CASE WHEN NOT has_header THEN 'header'
            WHEN len(fields) <> 4 THEN 'field_count'
            WHEN NOT regexp_full_match(fields[2], '\d{1,11}') THEN 'cpf'
            WHEN NOT regexp_full_match(fields[3], '(-?\d{1,14}(\.\d+)?)?') THEN 'amount'
            WHEN NOT regexp_full_match(fields[4], '\d\d/\d\d/\d{4}') OR ledger_day IS NULL
                THEN 'date' END AS reject
    FROM data_line WHERE kind IN ('opening', 'movement')
)
