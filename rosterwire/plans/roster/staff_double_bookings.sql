-- The days on which an employee's current legs belong to several trips.
WITH numbered AS (
    SELECT *, TRY_CAST(messagesequenceid AS BIGINT) AS message_no
    FROM crew_table
    WHERE regexp_full_match(messagesequenceid, '[0-9]{1,18}') AND flight_id <> '' AND mm_leg_id <> ''
), current_rows AS (
    SELECT * FROM numbered QUALIFY message_no = max(message_no) OVER (PARTITION BY flight_id, mm_leg_id)
)
SELECT staff_code, TRY_CAST(flight_date AS DATE) AS duty_date, count(DISTINCT crew_link_line) AS n_trips,
    min(crew_link_line) AS first_trip, max(crew_link_line) AS last_trip
FROM current_rows
WHERE staff_code <> '' AND crew_link_line <> ''
    AND regexp_full_match(flight_date, '(19|20)\d\d-\d\d-\d\d') AND duty_date IS NOT NULL
GROUP BY 1, 2
HAVING n_trips > 1
