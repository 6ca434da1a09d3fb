-- uses: bank
SELECT ledger_day, count(amount) AS n_clients,
    count(*) FILTER (cell_day = ledger_day) AS n_reported,
    count(*) FILTER (amount < 0) AS n_negative, coalesce(sum(amount), 0)::DOUBLE AS total
FROM client_position GROUP BY ledger_day
