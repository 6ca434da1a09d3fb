-- uses: bank
WITH judged AS (
    SELECT *,
        CASE WHEN source_file NOT IN (SELECT source_file FROM live_file) THEN 'ignored'
            WHEN cpf IS NULL OR ledger_day IS NULL THEN 'rejected'
            WHEN amount IS NULL THEN 'empty'
            WHEN EXISTS (
                SELECT 1 FROM cell c
                WHERE c.nome IS NOT DISTINCT FROM l.nome AND c.cpf = l.cpf
                    AND c.ledger_day = l.ledger_day AND c.file_date > l.file_date
            ) THEN 'superseded'
            ELSE 'effective' END AS fate
    FROM bank_line l WHERE kind = 'movement'
)
SELECT source_file, count(*) AS n_lines,
    count(*) FILTER (fate = 'ignored') AS n_ignored,
    count(*) FILTER (fate = 'rejected') AS n_rejected,
    count(*) FILTER (fate = 'empty') AS n_empty,
    count(*) FILTER (fate = 'superseded') AS n_superseded,
    count(*) FILTER (fate = 'effective') AS n_effective,
    coalesce(sum(amount) FILTER (fate = 'effective'), 0)::DOUBLE AS effective_total,
    count(*) FILTER (fate = 'effective' AND ledger_day < file_date) AS n_late,
    count(*) - count(DISTINCT (nome, cpf, amount, data_ref)) AS n_repeated
FROM judged GROUP BY source_file
