-- The records whose members, if any, are all dummies.
SELECT seq, nullif(sys_info.messagesequenceid, '') AS messagesequenceid,
    nullif(sys_info.messagetype, '') AS messagetype,
    nullif(flight_info.flight_id, '') AS flight_id, nullif(flight_info.mm_leg_id, '') AS mm_leg_id,
    CASE WHEN len(crew_info) > 0 THEN 'only_dummies' ELSE 'no_members' END AS reason,
    CAST(coalesce(len(crew_info), 0) AS INTEGER) AS n_dummies
FROM crew_records
WHERE len(list_filter(coalesce(crew_info, []), lambda m:
            (m.rank_no = 'S004' AND m.rank_name = '航班任务搭机' AND m.fjs_order = '0') IS NOT TRUE)) = 0
