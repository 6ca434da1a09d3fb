-- uses: survey
SELECT texts['survey_year'] AS survey_year, texts['respondent'] AS respondent,
    count(*) AS n_records, count(DISTINCT object_key) AS n_files,
    count(DISTINCT texts) AS n_versions, min(object_key) AS first_file
FROM response WHERE survey_year IS NOT NULL AND respondent IS NOT NULL
GROUP BY survey_year, respondent HAVING count(*) > 1
