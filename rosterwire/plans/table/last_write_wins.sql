-- The last waiting row per complete key, and every row with an incomplete one.
WITH updates AS (
    SELECT write_no, nullif(COLUMNS(* EXCLUDE (write_no, delivery_no, received_at)), '') AS '\0' FROM crew_updates
)
SELECT *, min(write_no) OVER same_key AS first_write_no, count(*) OVER same_key AS n_writes
FROM updates
WINDOW same_key AS (
    PARTITION BY messagesequenceid, flight_id, mm_leg_id, id_no,
        CASE WHEN messagesequenceid || flight_id || mm_leg_id || id_no IS NULL THEN write_no END
)
QUALIFY write_no = max(write_no) OVER same_key
