-- uses: market
WITH state AS (
    SELECT place, symbol, bool_or(coalesce(cap >= 10000000000, false)) AS selected
    FROM listing_line JOIN download USING (file_name) GROUP BY place, symbol
),
compared AS (
    SELECT place, symbol, later.selected AS is_in, earlier.selected AS was_in
    FROM state later
    FULL JOIN (SELECT place + 1 AS place, symbol, selected FROM state) earlier USING (place, symbol)
)
SELECT d.file_name, symbol, p.file_name AS previous_file,
    if(is_in, 'entered', 'left') AS direction,
    if(if(is_in, was_in, is_in) IS NULL, 'absent', 'cap') AS cause
FROM compared c JOIN download d ON d.place = c.place JOIN download p ON p.place = c.place - 1
WHERE coalesce(is_in, false) <> coalesce(was_in, false)
