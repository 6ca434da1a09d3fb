-- uses: bank
SELECT nome, cpf, ledger_day, file_date, lag(file_date) OVER history AS old_file_date,
    (lag(amount) OVER history)::DOUBLE AS old_amount, amount::DOUBLE AS new_amount,
    (amount - lag(amount) OVER history)::DOUBLE AS difference,
    (file_date - ledger_day)::INT AS days_late
FROM cell_version
WINDOW history AS (PARTITION BY nome, cpf, ledger_day ORDER BY file_rank)
QUALIFY row_number() OVER history > 1
