-- The records that an earlier record of their leg outnumbers.
WITH records AS (
    SELECT seq, flight_info.flight_id, flight_info.mm_leg_id,
        TRY_CAST(sys_info.messagesequenceid AS BIGINT) AS message_no
    FROM crew_records
    WHERE regexp_full_match(sys_info.messagesequenceid, '[0-9]{1,18}')
        AND flight_info.flight_id <> '' AND flight_info.mm_leg_id <> ''
)
SELECT *, max(message_no) OVER (
    PARTITION BY flight_id, mm_leg_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
) AS newest_no
FROM records
QUALIFY newest_no > message_no
