-- uses: bank
SELECT k.nome, k.cpf, k.status, count(c.amount) AS n_cells,
    min(ledger_day) AS first_day, arg_min(amount, ledger_day)::DOUBLE AS first_amount,
    max(ledger_day) AS closing_day, arg_max(amount, ledger_day)::DOUBLE AS closing_amount
FROM (
    SELECT nome, cpf,
        CASE WHEN min(file_rank) > 0 THEN 'new' WHEN max(file_rank) = 0 THEN 'dormant'
            ELSE 'active' END AS status
    FROM kept_line GROUP BY nome, cpf
) k
LEFT JOIN cell c ON c.nome IS NOT DISTINCT FROM k.nome AND c.cpf = k.cpf
GROUP BY k.nome, k.cpf, k.status
