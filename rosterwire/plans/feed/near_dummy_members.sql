-- The members who agree with a dummy in exactly two of the three telling fields.
WITH members AS (
    SELECT seq, coalesce(m.rank_no, '') AS rank_no, coalesce(m.rank_name, '') AS rank_name,
        coalesce(m.fjs_order, '') AS fjs_order
    FROM (SELECT seq, unnest(crew_info) AS m FROM crew_records)
), misses AS (
    SELECT seq, 'rank_no' AS field, rank_no AS sent_value, 'S004' AS expected
    FROM members WHERE rank_no <> 'S004' AND rank_name = '航班任务搭机' AND fjs_order = '0'
    UNION ALL
    SELECT seq, 'rank_name', rank_name, '航班任务搭机'
    FROM members WHERE rank_no = 'S004' AND rank_name <> '航班任务搭机' AND fjs_order = '0'
    UNION ALL
    SELECT seq, 'fjs_order', fjs_order, '0'
    FROM members WHERE rank_no = 'S004' AND rank_name = '航班任务搭机' AND fjs_order <> '0'
)
SELECT field, sent_value, upper(trim(sent_value, ' ')) = expected AS only_formatting,
    count(*) AS n_members, count(DISTINCT seq) AS n_messages
FROM misses
GROUP BY ALL
