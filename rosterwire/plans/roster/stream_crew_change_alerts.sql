-- The accepted records whose crew differs from that of the accepted record before.
WITH records AS (
    SELECT seq, flight_info.flight_id, flight_info.mm_leg_id,
        TRY_CAST(sys_info.messagesequenceid AS BIGINT) AS message_no,
        list_filter(coalesce(crew_info, []), lambda m:
            (m.rank_no = 'S004' AND m.rank_name = '航班任务搭机' AND m.fjs_order = '0') IS NOT TRUE) AS members,
        list_sort(list_distinct([m.staff_code FOR m IN members IF m.staff_code <> ''])) AS staff_codes
    FROM crew_records
    WHERE regexp_full_match(sys_info.messagesequenceid, '[0-9]{1,18}')
        AND flight_info.flight_id <> '' AND flight_info.mm_leg_id <> ''
), accepted AS (
    SELECT * FROM records QUALIFY message_no = max(message_no) OVER (PARTITION BY flight_id, mm_leg_id ORDER BY seq)
), compared AS (
    SELECT *, lag(staff_codes) OVER (PARTITION BY flight_id, mm_leg_id ORDER BY seq) AS previous FROM accepted
)
SELECT seq, flight_id, mm_leg_id, message_no,
    [code FOR code IN staff_codes IF NOT list_contains(previous, code)] AS added,
    [code FOR code IN previous IF NOT list_contains(staff_codes, code)] AS removed
FROM compared WHERE staff_codes <> previous
