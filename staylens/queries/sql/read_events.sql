WITH lines AS (SELECT * FROM event_csv_lines),
texts AS (
    SELECT *, ['user_id', 'event_time', 'event_type', 'feature'] AS required,
           fields[list_position(header, 'user_id')] AS id_text,
           fields[list_position(header, 'event_time')] AS time_text
    FROM ($csv_fields)
), judged AS (
    SELECT *, TRY_CAST(id_text AS BIGINT) AS id, TRY_CAST(time_text AS TIMESTAMP) AS moment,
           CASE WHEN list_sort([name FOR name IN header IF list_contains(required, name)])
                     IS DISTINCT FROM list_sort(required) THEN 'bad_header'
                WHEN len(fields) IS DISTINCT FROM len(header) THEN 'bad_shape'
                WHEN id_text IS NOT NULL
                     AND (id IS NULL OR NOT regexp_full_match(id_text, '-?[0-9]+')) THEN 'bad_id'
                WHEN time_text IS DISTINCT FROM moment::VARCHAR OR len(time_text) <> 19
                     THEN 'bad_time'
                ELSE 'ok' END AS status
    FROM texts
)
SELECT file_id, line_no, status,
       if(status = 'ok', id, NULL) AS user_id,
       if(status = 'ok', moment, NULL) AS event_time,
       if(status = 'ok', fields[list_position(header, 'event_type')], NULL) AS event_type,
       if(status = 'ok', fields[list_position(header, 'feature')], NULL) AS feature,
       event_time::DATE AS event_date, date_trunc('month', event_time)::DATE AS activity_month
FROM judged
