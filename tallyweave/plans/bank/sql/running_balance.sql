-- uses: bank
SELECT c.nome, c.cpf, ledger_day, coalesce(o.balance, 0)::DOUBLE AS opening, amount::DOUBLE AS net,
    (coalesce(o.balance, 0)
        + sum(amount) OVER (PARTITION BY c.nome, c.cpf ORDER BY ledger_day))::DOUBLE AS balance
FROM cell c
LEFT JOIN (SELECT nome, cpf, max(amount) AS balance FROM kept_line WHERE file_rank = 0 GROUP BY ALL) o
    ON o.nome IS NOT DISTINCT FROM c.nome AND o.cpf = c.cpf
WHERE file_rank > 0
