-- The real members whose staff code, or code and identity number, the table lacks.
WITH members AS (
    SELECT seq, sys_info, flight_info, unnest(crew_info) AS m,
        CAST(generate_subscripts(crew_info, 1) - 1 AS INTEGER) AS pos
    FROM crew_records
), people AS (
    SELECT seq, pos, m.staff_code, nullif(m.id_no, '') AS id_no
    FROM members
    WHERE m.staff_code <> '' AND (m.rank_no = 'S004' AND m.rank_name = '航班任务搭机' AND m.fjs_order = '0') IS NOT TRUE
)
SELECT *,
    CASE WHEN NOT EXISTS (FROM crew_table WHERE staff_code = people.staff_code) THEN 'new_staff'
        WHEN id_no IS NOT NULL
            AND NOT EXISTS (FROM crew_table WHERE staff_code = people.staff_code AND id_no = people.id_no)
        THEN 'new_id' END AS alert
FROM people WHERE alert IS NOT NULL
