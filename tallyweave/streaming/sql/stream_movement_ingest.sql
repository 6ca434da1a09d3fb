-- uses: bank
SELECT source_file, ledger_day, file_date, count(*) AS n_lines, sum(amount)::DOUBLE AS total
FROM bank_line WHERE file_date IS NOT NULL AND cpf IS NOT NULL AND ledger_day IS NOT NULL
GROUP BY source_file, ledger_day, file_date
