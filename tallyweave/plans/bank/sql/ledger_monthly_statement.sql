-- uses: bank
WITH every_day AS (
    SELECT nome, cpf,
        unnest(generate_series(min(ledger_day), (SELECT max(ledger_day) FROM kept_line),
            INTERVAL 1 DAY))::DATE AS held_on
    FROM cell GROUP BY nome, cpf
),
held AS (
    SELECT d.nome, d.cpf, held_on, arg_max(amount, ledger_day) AS amount
    FROM every_day d
    JOIN cell c ON c.nome IS NOT DISTINCT FROM d.nome AND c.cpf = d.cpf AND ledger_day <= held_on
    GROUP BY d.nome, d.cpf, held_on
)
SELECT nome, cpf, date_trunc('month', held_on)::DATE AS month_start, count(*) AS n_days,
    count(*) FILTER (amount < 0) AS negative_days, arg_max(amount, held_on)::DOUBLE AS closing,
    min(amount)::DOUBLE AS lowest, max(amount)::DOUBLE AS highest,
    sum(amount)::DOUBLE / count(*) AS mean_amount
FROM held GROUP BY ALL
