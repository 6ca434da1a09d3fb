-- uses: survey
WITH named AS (
    SELECT DISTINCT wholes['survey_year'] AS survey_year, column_name AS question, object_key,
        record_no, trim(unnest(string_split(answer, ';')), ' ') AS choice
    FROM response JOIN given_answer USING (object_key, record_no)
    WHERE column_name IN ('languages', 'data_stores') AND survey_year IS NOT NULL
),
answered AS (
    SELECT survey_year, question, count(DISTINCT (object_key, record_no)) AS n_answered
    FROM named WHERE choice <> '' GROUP BY ALL
)
SELECT survey_year, question, choice, count(*) AS n_chosen, n_answered,
    count(*) / n_answered AS share,
    rank() OVER (PARTITION BY survey_year, question ORDER BY count(*) DESC) AS choice_rank
FROM named JOIN answered USING (survey_year, question) WHERE choice <> ''
GROUP BY survey_year, question, choice, n_answered
