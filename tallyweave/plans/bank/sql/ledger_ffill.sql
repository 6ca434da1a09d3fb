-- uses: bank
SELECT nome, cpf, ledger_day, amount::DOUBLE AS amount,
    coalesce(cell_day < ledger_day, false) AS carried
FROM client_position
