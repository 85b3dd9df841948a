-- Each employee's legs per day and week, and their run of duty days.
WITH numbered AS (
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
), days AS (
    SELECT staff_code, duty_date, count(*) AS n_legs,
        duty_date - CAST(row_number() OVER (PARTITION BY staff_code ORDER BY duty_date) AS INTEGER) AS run
    FROM duties GROUP BY staff_code, duty_date
)
SELECT staff_code, duty_date, n_legs,
    CAST(sum(n_legs)
        OVER (PARTITION BY staff_code ORDER BY duty_date RANGE INTERVAL 6 DAYS PRECEDING) AS BIGINT) AS legs_7d,
    CAST(row_number() OVER (PARTITION BY staff_code, run ORDER BY duty_date) AS INTEGER) AS streak_days
FROM days
