-- The rows written by the deliveries in which no value exceeds 4,000 characters.
WITH updates AS (
    SELECT write_no, TIMESTAMPTZ '2024-04-01 00:00:00+00' AS clock,
        nullif(COLUMNS(* EXCLUDE (write_no, delivery_no, received_at)), '') AS '\0'
    FROM crew_updates
    WHERE delivery_no IN (
        SELECT delivery_no FROM crew_updates
        WHERE coalesce(length(COLUMNS(* EXCLUDE (write_no, delivery_no, received_at))), 0) <= 4000
        GROUP BY delivery_no
        HAVING count(*) = (SELECT count(*) FROM crew_updates AS sent WHERE sent.delivery_no = crew_updates.delivery_no)
    )
), writes AS (
    SELECT * EXCLUDE (write_no, clock), arg_min(clock, write_no) OVER same_key AS create_time, clock AS update_time
    FROM updates
    WINDOW same_key AS (
        PARTITION BY messagesequenceid, flight_id, mm_leg_id, id_no,
            CASE WHEN messagesequenceid || flight_id || mm_leg_id || id_no IS NULL THEN write_no END
    )
    QUALIFY write_no = max(write_no) OVER same_key
)
SELECT writes.* REPLACE (coalesce(crew_table.create_time, writes.create_time) AS create_time)
FROM writes LEFT JOIN crew_table USING (messagesequenceid, flight_id, mm_leg_id, id_no)
