-- The crew table after the rows received until 1 March 2024 are applied.
WITH updates AS (
    SELECT write_no, received_at AS clock,
        nullif(COLUMNS(* EXCLUDE (write_no, delivery_no, received_at)), '') AS '\0'
    FROM crew_updates
    WHERE received_at <= TIMESTAMPTZ '2024-03-01 00:00:00+00'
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
UNION ALL BY NAME
SELECT * FROM crew_table ANTI JOIN writes USING (messagesequenceid, flight_id, mm_leg_id, id_no)
