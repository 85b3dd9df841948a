-- How each text column is filled.
WITH cells AS (
    FROM (SELECT * EXCLUDE (create_time, update_time) FROM crew_table)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(*) FILTER (coalesce(value, '') = '') AS n_missing, count(*) FILTER (value <> '') AS n_filled,
    count(DISTINCT nullif(value, '')) AS n_distinct, count(*) FILTER (value LIKE ' %' OR value LIKE '% ') AS n_padded,
    CAST(coalesce(max(length(value)), 0) AS INTEGER) AS max_chars,
    CAST(coalesce(max(strlen(value)), 0) AS INTEGER) AS max_bytes
FROM cells GROUP BY column_name
