-- The earliest date on which an exposure from 10 January 2024 on can reach each person.
WITH RECURSIVE numbered AS (
    SELECT *, TRY_CAST(messagesequenceid AS BIGINT) AS message_no
    FROM crew_table
    WHERE regexp_full_match(messagesequenceid, '[0-9]{1,18}') AND flight_id <> '' AND mm_leg_id <> ''
), current_rows AS (
    SELECT * FROM numbered QUALIFY message_no = max(message_no) OVER (PARTITION BY flight_id, mm_leg_id)
), duties AS (
    SELECT DISTINCT flight_id, mm_leg_id, staff_code,
        CASE WHEN regexp_full_match(flight_date, '(19|20)\d\d-\d\d-\d\d')
            THEN TRY_CAST(flight_date AS DATE) END AS duty_date
    FROM current_rows
    WHERE staff_code <> '' AND duty_date IS NOT NULL
), reached(staff_code, exposed_on) AS (
    SELECT staff_code, duty_date FROM duties
    WHERE duty_date = (SELECT min(duty_date) FROM duties WHERE duty_date >= DATE '2024-01-10')
    UNION
    SELECT colleague.staff_code, colleague.duty_date
    FROM reached
    JOIN duties AS own ON own.staff_code = reached.staff_code AND own.duty_date > reached.exposed_on
    JOIN duties AS colleague USING (flight_id, mm_leg_id, duty_date)
)
SELECT staff_code, min(exposed_on) AS exposed_on FROM reached GROUP BY staff_code
