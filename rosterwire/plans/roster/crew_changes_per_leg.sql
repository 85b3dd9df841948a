-- The staff codes that only one of two successive versions of a leg lists.
WITH numbered AS (
    SELECT *, TRY_CAST(messagesequenceid AS BIGINT) AS message_no
    FROM crew_table
    WHERE regexp_full_match(messagesequenceid, '[0-9]{1,18}') AND flight_id <> '' AND mm_leg_id <> ''
), versions AS (
    SELECT *, row_number() OVER by_leg AS place, lag(message_no) OVER by_leg AS previous_no,
        lead(message_no) OVER by_leg AS next_no
    FROM (SELECT DISTINCT flight_id, mm_leg_id, message_no FROM numbered)
    WINDOW by_leg AS (PARTITION BY flight_id, mm_leg_id ORDER BY message_no)
), listed AS (
    SELECT DISTINCT versions.*, staff_code
    FROM numbered JOIN versions USING (flight_id, mm_leg_id, message_no)
    WHERE staff_code <> ''
)
SELECT flight_id, mm_leg_id, message_no, staff_code, previous_no, 'added' AS change_type
FROM listed AS newer
WHERE previous_no IS NOT NULL AND NOT EXISTS (
    FROM listed
    WHERE (flight_id, mm_leg_id, staff_code, place)
        = (newer.flight_id, newer.mm_leg_id, newer.staff_code, newer.place - 1)
)
UNION ALL
SELECT flight_id, mm_leg_id, next_no, staff_code, message_no, 'removed'
FROM listed AS older
WHERE next_no IS NOT NULL AND NOT EXISTS (
    FROM listed
    WHERE (flight_id, mm_leg_id, staff_code, place)
        = (older.flight_id, older.mm_leg_id, older.staff_code, older.place + 1)
)
