-- uses: bank
SELECT cpf, count(*) AS n_names, sum(n)::BIGINT AS n_lines,
    first(nome ORDER BY n DESC, nome) AS main_name, (sum(n) - max(n))::BIGINT AS other_lines,
    count(DISTINCT lower(replace(nome, ' ', ''))) = 1 AS cosmetic
FROM (
    SELECT cpf, nome, count(*) AS n FROM bank_line
    WHERE cpf IS NOT NULL AND nome IS NOT NULL GROUP BY ALL
)
GROUP BY cpf HAVING count(*) > 1
