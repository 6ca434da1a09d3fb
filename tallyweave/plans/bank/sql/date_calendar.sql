-- uses: bank
SELECT label, ledger_day, first_rank, label_no,
    CASE WHEN ledger_day IS NOT NULL THEN count(ledger_day) OVER (ORDER BY ledger_day) END::INT
        AS day_no,
    n_lines
FROM date_label
