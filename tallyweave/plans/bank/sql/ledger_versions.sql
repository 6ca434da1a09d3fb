-- uses: bank
WITH known_cell AS (
    SELECT f.file_date, nome, cpf, ledger_day, arg_max(amount, v.file_rank) AS amount
    FROM live_file f JOIN cell_version v ON v.file_rank <= f.file_rank
    GROUP BY f.file_date, nome, cpf, ledger_day
),
known_client AS (
    SELECT file_date, nome, cpf, count(*) AS n_cells, arg_max(amount, ledger_day) AS closing
    FROM known_cell GROUP BY ALL
)
SELECT file_date, count(cpf) AS n_clients, coalesce(sum(n_cells), 0)::BIGINT AS n_cells,
    coalesce(sum(closing), 0)::DOUBLE AS closing_total
FROM live_file LEFT JOIN known_client USING (file_date)
GROUP BY file_date
