WITH lines AS (SELECT * FROM user_csv_lines),
texts AS (
    SELECT *, ['user_id', 'signup_date', 'signup_month', 'channel', 'plan', 'country'] AS required,
           fields[list_position(header, 'user_id')] AS id_text,
           fields[list_position(header, 'signup_date')] AS day_text,
           fields[list_position(header, 'signup_month')] AS month_text
    FROM ($csv_fields)
), checked AS (
    SELECT *, TRY_CAST(id_text AS BIGINT) AS id,
           CASE WHEN list_sort([name FOR name IN header IF list_contains(required, name)])
                     IS DISTINCT FROM list_sort(required) THEN 'bad_header'
                WHEN len(fields) IS DISTINCT FROM len(header) THEN 'bad_shape'
                WHEN id IS NULL OR NOT regexp_full_match(id_text, '-?[0-9]+') THEN 'bad_id'
                WHEN list_bool_or([
                    text IS DISTINCT FROM TRY_CAST(text AS DATE)::VARCHAR OR len(text) <> 10
                    FOR text IN [day_text, month_text]
                ]) THEN 'bad_date' END AS fault
    FROM texts
), judged AS (
    SELECT *, fault IS NULL
              AND row_number() OVER (PARTITION BY fault, id ORDER BY file_id, line_no) = 1 AS is_ok
    FROM checked
)
SELECT file_id, line_no, coalesce(fault, if(is_ok, 'ok', 'repeated_id')) AS status,
       if(is_ok, id, NULL) AS user_id,
       if(is_ok, TRY_CAST(day_text AS DATE), NULL) AS signup_date,
       if(is_ok, TRY_CAST(month_text AS DATE), NULL) AS signup_month,
       if(is_ok, fields[list_position(header, 'channel')], NULL) AS channel,
       if(is_ok, fields[list_position(header, 'plan')], NULL) AS plan,
       if(is_ok, fields[list_position(header, 'country')], NULL) AS country
FROM judged
