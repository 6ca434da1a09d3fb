-- uses: bank
WITH day_place AS (
    SELECT ledger_day, row_number() OVER (ORDER BY min(file_rank), data_ref) AS place
    FROM kept_line GROUP BY ledger_day, data_ref
),
in_file_order AS (
    SELECT p.nome, p.cpf, p.ledger_day, p.amount AS calendar_amount,
        arg_max(c.amount, c.place) AS file_order_amount, arg_max(c.ledger_day, c.place) AS taken_on
    FROM (SELECT * FROM client_position JOIN day_place USING (ledger_day)) p
    LEFT JOIN (SELECT * FROM cell JOIN day_place USING (ledger_day)) c
        ON c.nome IS NOT DISTINCT FROM p.nome AND c.cpf = p.cpf AND c.place <= p.place
    GROUP BY p.nome, p.cpf, p.ledger_day, p.amount
)
SELECT nome, cpf, ledger_day, calendar_amount::DOUBLE AS calendar_amount,
    file_order_amount::DOUBLE AS file_order_amount,
    coalesce(taken_on > ledger_day, false) AS from_future
FROM in_file_order WHERE calendar_amount IS DISTINCT FROM file_order_amount
