-- The distinct rows of each leg's highest message number.
WITH numbered AS (
    SELECT *, TRY_CAST(messagesequenceid AS BIGINT) AS message_no
    FROM crew_table
    WHERE regexp_full_match(messagesequenceid, '[0-9]{1,18}') AND flight_id <> '' AND mm_leg_id <> ''
), current_rows AS (
    SELECT * FROM numbered QUALIFY message_no = max(message_no) OVER (PARTITION BY flight_id, mm_leg_id)
)
SELECT DISTINCT nullif(COLUMNS(* EXCLUDE (create_time, update_time, message_no)), '') AS '\0', message_no
FROM current_rows
