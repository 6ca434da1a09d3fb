-- Terms of the head office's ledger. The opening has a null file_date and file_rank 0.
bank_line AS (
    SELECT kind, source_file, nome, cpf, data_ref,
        CASE WHEN abs(value) < 1e14 THEN value::VARCHAR::DECIMAL(38, 2) END AS amount,
        CASE WHEN regexp_full_match(data_ref, '\d\d/\d\d/\d{4}') AND data_ref NOT LIKE '%0000'
            THEN try_strptime(data_ref, '%d/%m/%Y')::DATE END AS ledger_day,
        try_strptime(regexp_extract(source_file, 'movimentacao[^/]*_(\d\d_\d\d_\d{4})\.txt$', 1),
            '%d_%m_%Y')::DATE AS file_date
    FROM (
        SELECT 'opening' AS kind, 'tabela_saldo_inicial.txt' AS source_file, nome, cpf,
            saldo_inicial_cc AS value, data_ref
        FROM opening_balances
        UNION ALL
        SELECT 'movement', source_file, nome, cpf, movimentacao_dia, data_ref FROM movements
    )
),
live_file AS (
    SELECT file_date, max(source_file) AS source_file,
        row_number() OVER (ORDER BY file_date)::INT AS file_rank
    FROM bank_line WHERE file_date IS NOT NULL GROUP BY file_date
),
live_line AS (
    SELECT *, 0 AS file_rank FROM bank_line WHERE kind = 'opening'
    UNION ALL
    SELECT l.*, f.file_rank FROM bank_line l JOIN live_file f USING (source_file)
),
date_label AS (
    SELECT *, row_number() OVER (ORDER BY first_rank, label <> 'null', label)::INT AS label_no
    FROM (
        SELECT coalesce(data_ref, 'null') AS label, ledger_day, min(file_rank) AS first_rank,
            count(*) AS n_lines
        FROM live_line GROUP BY ALL
    )
),
kept_line AS (SELECT * FROM live_line WHERE cpf IS NOT NULL AND ledger_day IS NOT NULL),
client AS (SELECT DISTINCT nome, cpf FROM kept_line),
ledger_calendar AS (SELECT DISTINCT ledger_day FROM kept_line),
cell_version AS (
    SELECT nome, cpf, ledger_day, file_rank, file_date,
        CASE WHEN file_rank = 0 THEN max(amount) ELSE sum(amount) END AS amount
    FROM kept_line WHERE amount IS NOT NULL
    GROUP BY nome, cpf, ledger_day, file_rank, file_date
),
cell AS (
    SELECT *, count(*) OVER (PARTITION BY nome, cpf, ledger_day) AS n_versions
    FROM cell_version
    QUALIFY row_number() OVER (PARTITION BY nome, cpf, ledger_day ORDER BY file_rank DESC) = 1
),
client_day AS (
    SELECT nome, cpf, unnest((SELECT list(ledger_day) FROM ledger_calendar)) AS ledger_day
    FROM client
),
client_position AS (
    SELECT d.nome, d.cpf, d.ledger_day, arg_max(c.amount, c.ledger_day) AS amount,
        max(c.ledger_day) AS cell_day
    FROM client_day d
    LEFT JOIN cell c
        ON c.nome IS NOT DISTINCT FROM d.nome AND c.cpf = d.cpf AND c.ledger_day <= d.ledger_day
    GROUP BY d.nome, d.cpf, d.ledger_day
)
