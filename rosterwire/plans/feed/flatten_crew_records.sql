-- One crew row per member who isn't a dummy.
WITH members AS (
    SELECT seq, sys_info, flight_info, unnest(crew_info) AS m,
        CAST(generate_subscripts(crew_info, 1) - 1 AS INTEGER) AS pos
    FROM crew_records
), flat AS (
    SELECT seq, pos, sys_info.*, flight_info.*, m.* EXCLUDE (flight_id, firstlaunch, op_time)
    FROM members
    WHERE (m.rank_no = 'S004' AND m.rank_name = '航班任务搭机' AND m.fjs_order = '0') IS NOT TRUE
)
SELECT seq, pos, nullif(COLUMNS(* EXCLUDE (seq, pos)), '') AS '\0' FROM flat
