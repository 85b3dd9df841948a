-- Each leg's record with the highest message number, the latest among equals.
WITH records AS (
    SELECT seq, flight_info.flight_id, flight_info.mm_leg_id,
        TRY_CAST(sys_info.messagesequenceid AS BIGINT) AS message_no,
        list_filter(coalesce(crew_info, []), lambda m:
            (m.rank_no = 'S004' AND m.rank_name = '航班任务搭机' AND m.fjs_order = '0') IS NOT TRUE) AS members,
        list_sort(list_distinct([m.staff_code FOR m IN members IF m.staff_code <> ''])) AS staff_codes
    FROM crew_records
    WHERE regexp_full_match(sys_info.messagesequenceid, '[0-9]{1,18}')
        AND flight_info.flight_id <> '' AND flight_info.mm_leg_id <> ''
)
SELECT flight_id, mm_leg_id, message_no, seq, CAST(len(members) AS INTEGER) AS n_members, staff_codes
FROM records
QUALIFY row_number() OVER (PARTITION BY flight_id, mm_leg_id ORDER BY message_no DESC, seq DESC) = 1
