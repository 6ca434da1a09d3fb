-- uses: bank
SELECT nome, cpf, ledger_day, final::DOUBLE AS amount, previous::DOUBLE AS previous_amount,
    CASE WHEN previous IS NULL THEN 'inserted' WHEN previous <> final THEN 'updated'
        ELSE 'kept' END AS outcome
FROM (
    SELECT nome, cpf, ledger_day, arg_max(amount, file_rank) AS final,
        arg_max(amount, file_rank) FILTER (file_rank = 0 OR file_date <= '2024-01-31') AS previous
    FROM cell_version GROUP BY ALL
)
