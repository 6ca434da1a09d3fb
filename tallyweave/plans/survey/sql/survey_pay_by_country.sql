-- uses: survey
SELECT survey_year, country, count(*) AS n_answers, avg(pay) AS mean_pay,
    quantile_cont(pay, 0.25) AS p25, quantile_cont(pay, 0.5) AS p50, quantile_cont(pay, 0.75) AS p75
FROM (
    SELECT wholes['survey_year'] AS survey_year, texts['country'] AS country,
        numbers['annual_pay'] AS pay
    FROM response
)
WHERE survey_year IS NOT NULL AND pay > 0
GROUP BY survey_year, country
