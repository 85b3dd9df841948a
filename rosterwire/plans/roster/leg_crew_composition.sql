-- Heads per post, captain and passports in each leg's current rows.
WITH numbered AS (
    SELECT *, TRY_CAST(messagesequenceid AS BIGINT) AS message_no
    FROM crew_table
    WHERE regexp_full_match(messagesequenceid, '[0-9]{1,18}') AND flight_id <> '' AND mm_leg_id <> ''
), current_rows AS (
    SELECT * FROM numbered QUALIFY message_no = max(message_no) OVER (PARTITION BY flight_id, mm_leg_id)
), people AS (
    SELECT *, nullif(staff_code, '') AS person FROM current_rows
)
SELECT flight_id, mm_leg_id, message_no, count(DISTINCT person) AS n_staff,
    count(DISTINCT person) FILTER (post = 'PILOT') AS n_pilots,
    count(DISTINCT person) FILTER (post = 'CABIN') AS n_cabin,
    count(DISTINCT person) FILTER (post = 'SECURITY') AS n_security,
    count(*) FILTER (rank_no = 'P001') > 0 AS has_captain,
    count(*) FILTER (flight_flag = 'I') > 0 AS international,
    if(international, n_staff - count(DISTINCT person) FILTER (passport_code <> ''), 0) AS n_no_passport
FROM people GROUP BY flight_id, mm_leg_id, message_no
