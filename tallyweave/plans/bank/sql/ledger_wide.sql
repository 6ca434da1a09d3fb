-- uses: bank
SELECT k.nome, k.cpf,
    arg_max(amount, ledger_day) FILTER (ledger_day <= '2023-12-20')::DOUBLE AS d_20231220,
    arg_max(amount, ledger_day) FILTER (ledger_day <= '2023-12-25')::DOUBLE AS d_20231225,
    arg_max(amount, ledger_day) FILTER (ledger_day <= '2023-12-31')::DOUBLE AS d_20231231,
    arg_max(amount, ledger_day) FILTER (ledger_day <= '2024-01-31')::DOUBLE AS d_20240131,
    arg_max(amount, ledger_day) FILTER (ledger_day <= '2024-02-18')::DOUBLE AS d_20240218
FROM client k LEFT JOIN cell c ON c.nome IS NOT DISTINCT FROM k.nome AND c.cpf = k.cpf
GROUP BY k.nome, k.cpf
