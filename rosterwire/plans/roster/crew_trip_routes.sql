-- Each trip's current segments as a route.
WITH numbered AS (
    SELECT *, TRY_CAST(messagesequenceid AS BIGINT) AS message_no
    FROM crew_table
    WHERE regexp_full_match(messagesequenceid, '[0-9]{1,18}') AND flight_id <> '' AND mm_leg_id <> ''
), current_rows AS (
    SELECT * FROM numbered QUALIFY message_no = max(message_no) OVER (PARTITION BY flight_id, mm_leg_id)
), segments AS (
    SELECT DISTINCT crew_link_line, mm_leg_id, flight_id, departure_airport, arrival_airport,
        CASE WHEN regexp_full_match(flight_date, '(19|20)\d\d-\d\d-\d\d') THEN TRY_CAST(flight_date AS DATE) END AS day
    FROM current_rows
    WHERE day IS NOT NULL AND crew_link_line <> '' AND departure_airport <> '' AND arrival_airport <> ''
), chained AS (
    SELECT *, row_number() OVER trip AS place, lag(arrival_airport) OVER trip AS came_to
    FROM segments
    WINDOW trip AS (PARTITION BY crew_link_line ORDER BY day, mm_leg_id, flight_id, departure_airport, arrival_airport)
)
SELECT crew_link_line, CAST(count(*) AS INTEGER) AS n_segments, min(day) AS first_date, max(day) AS last_date,
    string_agg(departure_airport || '>' || arrival_airport, ',' ORDER BY place) AS route,
    CAST(count(*) FILTER (departure_airport <> came_to) AS INTEGER) AS n_breaks,
    arg_min(departure_airport, place) = arg_max(arrival_airport, place) AS returns_home
FROM chained GROUP BY crew_link_line
