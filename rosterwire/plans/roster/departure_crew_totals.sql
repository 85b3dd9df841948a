-- Current legs, staff and assignments by carrier, airport and date, with subtotals.
WITH numbered AS (
    SELECT *, TRY_CAST(messagesequenceid AS BIGINT) AS message_no
    FROM crew_table
    WHERE regexp_full_match(messagesequenceid, '[0-9]{1,18}') AND flight_id <> '' AND mm_leg_id <> ''
), current_rows AS (
    SELECT * FROM numbered QUALIFY message_no = max(message_no) OVER (PARTITION BY flight_id, mm_leg_id)
), assignments AS (
    SELECT nullif(carrier, '') AS carrier, nullif(departure_airport, '') AS departure_airport,
        CASE WHEN regexp_full_match(flight_date, '(19|20)\d\d-\d\d-\d\d')
            THEN TRY_CAST(flight_date AS DATE) END AS flight_date,
        (flight_id, mm_leg_id) AS leg, nullif(staff_code, '') AS person
    FROM current_rows
)
SELECT CAST(3 - grouping(carrier) - grouping(departure_airport) - grouping(flight_date) AS INTEGER) AS depth,
    carrier, departure_airport, flight_date, count(DISTINCT leg) AS n_legs, count(DISTINCT person) AS n_staff,
    count(DISTINCT (leg, person)) FILTER (person IS NOT NULL) AS n_assignments
FROM assignments GROUP BY ROLLUP (carrier, departure_airport, flight_date)
HAVING count(*) > 0
