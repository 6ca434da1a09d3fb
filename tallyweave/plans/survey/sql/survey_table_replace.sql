-- uses: survey
SELECT column_name,
    (SELECT count(*) FROM loaded_record WHERE starts_with(object_key, 'survey_pilot/')) AS n_rows,
    count(answer) AS n_filled
FROM csv_column LEFT JOIN given_answer USING (object_key, column_name)
WHERE starts_with(object_key, 'survey_pilot/')
GROUP BY column_name
