-- uses: bank
SELECT kind, source_file, count(*) AS n_lines, count(*) - count(nome) AS null_nome,
    count(*) - count(cpf) AS null_cpf, count(*) - count(amount) AS null_amount,
    count(*) - count(data_ref) AS null_date, count(data_ref) - count(ledger_day) AS bad_date,
    count(*) FILTER (cpf IS NULL OR ledger_day IS NULL) AS n_rejected
FROM bank_line GROUP BY kind, source_file
