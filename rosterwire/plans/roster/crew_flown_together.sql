-- Each employee's three most frequent colleagues on current legs.
WITH numbered AS (
    SELECT *, TRY_CAST(messagesequenceid AS BIGINT) AS message_no
    FROM crew_table
    WHERE regexp_full_match(messagesequenceid, '[0-9]{1,18}') AND flight_id <> '' AND mm_leg_id <> ''
), current_rows AS (
    SELECT * FROM numbered QUALIFY message_no = max(message_no) OVER (PARTITION BY flight_id, mm_leg_id)
), members AS (
    SELECT DISTINCT flight_id, mm_leg_id, staff_code FROM current_rows WHERE staff_code <> ''
), shared AS (
    SELECT one.staff_code, other.staff_code AS colleague_code, count(*) AS n_shared
    FROM members AS one JOIN members AS other USING (flight_id, mm_leg_id)
    WHERE one.staff_code <> other.staff_code
    GROUP BY ALL
)
SELECT staff_code,
    CAST(row_number() OVER (PARTITION BY staff_code ORDER BY n_shared DESC, colleague_code) AS INTEGER) AS place,
    colleague_code, n_shared
FROM shared QUALIFY place <= 3
