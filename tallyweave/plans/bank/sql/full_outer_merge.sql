-- uses: bank
WITH old_side AS (
    SELECT nome, cpf, max(amount) AS amount, true AS present
    FROM live_line WHERE file_rank = 0 GROUP BY nome, cpf
),
new_side AS (
    SELECT nome, cpf, sum(amount) AS amount, true AS present
    FROM live_line WHERE file_rank > 0 GROUP BY nome, cpf, file_rank
    QUALIFY file_rank = max(file_rank) OVER (PARTITION BY nome, cpf)
)
SELECT coalesce(o.nome, n.nome) AS nome, coalesce(o.cpf, n.cpf) AS cpf,
    CASE WHEN n.present IS NULL THEN 'old' WHEN o.present IS NULL THEN 'new' ELSE 'both' END
        AS presence,
    o.amount::DOUBLE AS old_amount, n.amount::DOUBLE AS new_amount,
    coalesce(n.amount, o.amount)::DOUBLE AS merged
FROM old_side o FULL JOIN new_side n ON o.nome = n.nome AND o.cpf = n.cpf
