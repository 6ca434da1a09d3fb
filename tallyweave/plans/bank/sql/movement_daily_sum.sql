-- uses: bank
SELECT source_file, nome, cpf, data_ref, sum(amount)::DOUBLE AS total, count(*) AS n_lines,
    count(amount) AS n_amounts
FROM bank_line WHERE kind = 'movement' GROUP BY ALL
