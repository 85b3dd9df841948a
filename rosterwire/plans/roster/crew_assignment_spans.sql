-- The runs of successive versions of a leg that list a staff code.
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
), runs AS (
    SELECT *, place - row_number() OVER (PARTITION BY flight_id, mm_leg_id, staff_code ORDER BY place) AS run
    FROM listed
)
SELECT flight_id, mm_leg_id, staff_code, min(message_no) AS from_no, arg_max_null(next_no, place) AS until_no,
    count(*) AS n_versions
FROM runs GROUP BY flight_id, mm_leg_id, staff_code, run
