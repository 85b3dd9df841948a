-- Records and members per hour of sending and carrier.
WITH records AS (
    SELECT enqueued_at, coalesce(flight_info.carrier, '') AS carrier, coalesce(len(crew_info), 0) AS n_members,
        CASE WHEN regexp_full_match(sys_info.senddatetime, '(19|20)\d\d-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN TRY_CAST(sys_info.senddatetime || '+00' AS TIMESTAMPTZ) END AS sent_at,
        len(list_filter(coalesce(crew_info, []), lambda m:
            (m.rank_no = 'S004' AND m.rank_name = '航班任务搭机' AND m.fjs_order = '0') IS NOT TRUE)) AS n_real
    FROM crew_records
)
SELECT to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS hour_start, carrier, count(*) AS n_messages,
    CAST(sum(n_real) AS BIGINT) AS n_rows, CAST(sum(n_members - n_real) AS BIGINT) AS n_dummies,
    count(*) FILTER (epoch_us(enqueued_at) - epoch_us(sent_at) > 3600000000) AS n_late
FROM records WHERE sent_at IS NOT NULL
GROUP BY ALL
