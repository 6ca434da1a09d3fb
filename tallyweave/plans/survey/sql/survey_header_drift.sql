-- uses: survey
WITH placed AS (SELECT * FROM csv_column WHERE starts_with(object_key, 'survey/')),
usual AS (
    SELECT column_name, column_no AS usual_no FROM placed GROUP BY column_name, column_no
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, column_no) = 1
)
SELECT object_key, column_name, column_no, usual_no,
    CASE WHEN column_no IS NULL THEN 'missing' WHEN column_no = usual_no THEN 'usual'
        ELSE 'moved' END AS status
FROM (SELECT DISTINCT object_key, unnest((SELECT list(column_name) FROM usual)) AS column_name
    FROM placed)
JOIN usual USING (column_name)
LEFT JOIN placed USING (object_key, column_name)
