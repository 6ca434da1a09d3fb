-- uses: bank
SELECT nome, cpf, ledger_day AS valid_from,
    lead(ledger_day) OVER (PARTITION BY nome, cpf ORDER BY ledger_day) AS valid_to,
    amount::DOUBLE AS amount
FROM (
    SELECT * FROM cell
    QUALIFY amount IS DISTINCT FROM lag(amount) OVER (PARTITION BY nome, cpf ORDER BY ledger_day)
)
