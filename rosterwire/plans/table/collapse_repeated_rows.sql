-- One row per set of rows that are equal in all text columns.
SELECT nullif(COLUMNS(* EXCLUDE (create_time, update_time)), '') AS '\0',
    min(create_time) AS create_time, max(update_time) AS update_time, count(*) AS n_copies
FROM crew_table GROUP BY ALL
