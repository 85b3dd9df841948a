-- What merging each key's last waiting row would do to the table.
WITH writes AS (
    SELECT *, nullif(messagesequenceid, '') || nullif(flight_id, '') || nullif(mm_leg_id, '') || nullif(id_no, '')
        IS NOT NULL AS has_key
    FROM crew_updates
    QUALIFY NOT has_key OR write_no = max(write_no) OVER (PARTITION BY messagesequenceid, flight_id, mm_leg_id, id_no)
), matches AS (
    SELECT write_no, to_json(writes) AS new_row, to_json(crew_table) AS old_row
    FROM writes JOIN crew_table USING (messagesequenceid, flight_id, mm_leg_id, id_no)
    WHERE has_key
), differences AS (
    SELECT write_no, string_agg(DISTINCT name, ',' ORDER BY name) AS changed_columns
    FROM matches, unnest(json_keys(old_row)) AS names(name)
    WHERE name NOT IN ('create_time', 'update_time')
        AND coalesce(new_row ->> name, '') <> coalesce(old_row ->> name, '')
    GROUP BY write_no
)
SELECT write_no,
    CASE WHEN NOT has_key THEN 'insert_keyless' WHEN n IS NULL THEN 'insert'
        WHEN differences.changed_columns IS NULL THEN 'touch' ELSE 'update' END AS action,
    coalesce(n, 0) AS n_matched, coalesce(differences.changed_columns, '') AS changed_columns
FROM writes
LEFT JOIN (SELECT write_no, count(*) AS n FROM matches GROUP BY write_no) USING (write_no)
LEFT JOIN differences USING (write_no)
