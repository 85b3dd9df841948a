-- The legs whose newest record has no crew and is at least as new as anything stored for them.
WITH newest_records AS (
    SELECT flight_info.flight_id, flight_info.mm_leg_id, crew_info,
        TRY_CAST(sys_info.messagesequenceid AS BIGINT) AS emptied_no
    FROM crew_records
    WHERE regexp_full_match(sys_info.messagesequenceid, '[0-9]{1,18}')
    QUALIFY row_number() OVER (
        PARTITION BY flight_info.flight_id, flight_info.mm_leg_id ORDER BY emptied_no DESC, seq DESC
    ) = 1
), stored AS (
    SELECT flight_id, mm_leg_id, TRY_CAST(messagesequenceid AS BIGINT) AS stored_no,
        count(DISTINCT nullif(staff_code, '')) AS n_staff
    FROM crew_table
    WHERE regexp_full_match(messagesequenceid, '[0-9]{1,18}') AND flight_id <> '' AND mm_leg_id <> ''
    GROUP BY 1, 2, 3
    QUALIFY stored_no = max(stored_no) OVER (PARTITION BY flight_id, mm_leg_id)
)
SELECT flight_id, mm_leg_id, stored_no, n_staff, emptied_no
FROM stored JOIN newest_records USING (flight_id, mm_leg_id)
WHERE emptied_no >= stored_no
    AND len(list_filter(coalesce(crew_info, []), lambda m:
        (m.rank_no = 'S004' AND m.rank_name = '航班任务搭机' AND m.fjs_order = '0') IS NOT TRUE)) = 0
