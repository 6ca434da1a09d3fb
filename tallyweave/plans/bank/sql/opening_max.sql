-- uses: bank
SELECT nome, cpf, data_ref, max(amount)::DOUBLE AS balance, count(*) AS n_lines,
    count(DISTINCT amount) > 1 AS conflicting
FROM bank_line WHERE kind = 'opening' GROUP BY ALL
