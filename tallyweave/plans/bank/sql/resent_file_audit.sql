-- uses: bank
WITH resent AS (
    SELECT f.file_date, max(l.source_file) AS old_file, f.source_file AS new_file
    FROM (SELECT DISTINCT file_date, source_file FROM bank_line) f
    JOIN bank_line l ON l.file_date = f.file_date AND l.source_file < f.source_file
    GROUP BY f.file_date, f.source_file
),
compared AS (
    SELECT r.file_date, old_file, new_file, nome, cpf, ledger_day,
        sum(amount) FILTER (source_file = old_file) AS old_amount,
        sum(amount) FILTER (source_file = new_file) AS new_amount
    FROM resent r JOIN bank_line l USING (file_date)
    WHERE cpf IS NOT NULL AND ledger_day IS NOT NULL
    GROUP BY ALL
)
SELECT * REPLACE (old_amount::DOUBLE AS old_amount, new_amount::DOUBLE AS new_amount),
    CASE WHEN old_amount IS NULL THEN 'added' WHEN new_amount IS NULL THEN 'withdrawn'
        ELSE 'changed' END AS change
FROM compared c WHERE c.old_amount IS DISTINCT FROM c.new_amount
