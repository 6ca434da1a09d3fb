-- uses: bank
SELECT k.nome, k.cpf,
    sum(amount) FILTER (strftime(ledger_day, '%Y-%m') = '2023-12')::DOUBLE AS m2023_12,
    sum(amount) FILTER (strftime(ledger_day, '%Y-%m') = '2024-01')::DOUBLE AS m2024_01,
    sum(amount) FILTER (strftime(ledger_day, '%Y-%m') = '2024-02')::DOUBLE AS m2024_02,
    sum(amount) FILTER (ledger_day NOT BETWEEN '2023-12-01' AND '2024-02-29')::DOUBLE
        AS other_months,
    sum(amount)::DOUBLE AS all_months
FROM (SELECT DISTINCT nome, cpf FROM kept_line WHERE file_rank > 0) k
LEFT JOIN cell c ON c.nome IS NOT DISTINCT FROM k.nome AND c.cpf = k.cpf AND c.file_rank > 0
GROUP BY k.nome, k.cpf
