-- uses: bank
SELECT nome, cpf, ledger_day, amount::DOUBLE AS amount, file_date, n_versions FROM cell
