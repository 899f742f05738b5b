-- The data lines of `lines` with their own `fields` and the `header` of their file.
WITH split AS (
    SELECT *,
           CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
               nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
               FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
           ] END AS fields
    FROM lines
)
SELECT line.file_id, line.line_no, line.fields, top.fields AS header
FROM split AS line
LEFT JOIN split AS top ON top.file_id = line.file_id AND top.line_no = 1
WHERE line.line_no <> 1 AND line.line_text <> ''
