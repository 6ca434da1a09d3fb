-- uses: bank
WITH RECURSIVE holder AS (
    SELECT DISTINCT nome, cpf, nullif(lower(replace(nome, ' ', '')), '') AS folded
    FROM bank_line WHERE cpf IS NOT NULL
),
link AS (SELECT DISTINCT a.cpf, b.cpf AS other FROM holder a JOIN holder b USING (folded)),
reach AS (
    SELECT cpf, cpf AS origin FROM holder
    UNION
    SELECT link.other, origin FROM reach JOIN link USING (cpf) WHERE origin < link.other
)
SELECT nome, cpf, group_cpf, count(*) OVER (PARTITION BY group_cpf) AS n_clients,
    count(DISTINCT cpf) OVER (PARTITION BY group_cpf) AS n_cpfs
FROM holder JOIN (SELECT cpf, min(origin) AS group_cpf FROM reach GROUP BY cpf) USING (cpf)
