-- Rows with an incomplete key, per day of creation and set of missing columns.
WITH copies AS (
    SELECT CAST(timezone('UTC', create_time) AS DATE) AS created_on,
        nullif(COLUMNS(* EXCLUDE (create_time, update_time)), '') AS '\0', count(*) AS n
    FROM crew_table GROUP BY ALL
)
SELECT created_on,
    concat_ws(',', if(messagesequenceid IS NULL, 'messagesequenceid', NULL), if(flight_id IS NULL, 'flight_id', NULL),
        if(mm_leg_id IS NULL, 'mm_leg_id', NULL), if(id_no IS NULL, 'id_no', NULL)) AS missing_columns,
    CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_distinct, CAST(sum(n - 1) AS BIGINT) AS n_surplus
FROM copies WHERE messagesequenceid || flight_id || mm_leg_id || id_no IS NULL
GROUP BY ALL
