-- The key values that fill at least 0.5 % of the rows.
SELECT column_name, key_value, count(*) AS approx_rows
FROM crew_table UNPIVOT (key_value FOR column_name IN (messagesequenceid, flight_id, mm_leg_id, id_no))
WHERE key_value <> ''
GROUP BY ALL
HAVING count(*) * 200 >= (SELECT count(*) FROM crew_table)
