-- uses: deliveries
SELECT delivery_id, file_path, line_no, kind, nome, cpf, amount::DOUBLE AS amount, ledger_day, reject
FROM checked_line WHERE reject IS NULL
UNION ALL
SELECT delivery_id, file_path, line_no, kind, NULL, NULL, NULL, NULL, reject
FROM checked_line WHERE reject IS NOT NULL
