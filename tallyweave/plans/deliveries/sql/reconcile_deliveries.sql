-- uses: deliveries
WITH counted AS (
    SELECT * FROM delivered_file WHERE kind IN ('opening', 'movement')
    QUALIFY file_path = max(file_path) OVER (PARTITION BY delivery_id, file_date)
),
fit AS (
    SELECT delivery_id FROM counted GROUP BY delivery_id
    HAVING count(DISTINCT kind) = 2 AND bool_and(has_header)
),
used AS (
    SELECT * FROM checked_line
    SEMI JOIN counted USING (delivery_id, file_path) SEMI JOIN fit USING (delivery_id)
    WHERE reject IS NULL
),
cell AS (
    SELECT delivery_id, nome, cpf, ledger_day,
        CASE WHEN file_date IS NULL THEN max(amount) ELSE sum(amount) END AS amount
    FROM used WHERE amount IS NOT NULL GROUP BY delivery_id, nome, cpf, ledger_day, file_date
    QUALIFY row_number() OVER (
        PARTITION BY delivery_id, nome, cpf, ledger_day ORDER BY file_date DESC NULLS LAST) = 1
),
client_day AS (
    SELECT * FROM (SELECT DISTINCT delivery_id, nome, cpf FROM used)
    JOIN (SELECT DISTINCT delivery_id, ledger_day FROM used) USING (delivery_id)
)
SELECT d.delivery_id, d.nome, d.cpf, d.ledger_day, arg_max(amount, c.ledger_day)::DOUBLE AS amount
FROM client_day d
LEFT JOIN cell c ON c.delivery_id = d.delivery_id AND c.nome IS NOT DISTINCT FROM d.nome
    AND c.cpf = d.cpf AND c.ledger_day <= d.ledger_day
GROUP BY ALL
