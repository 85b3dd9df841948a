-- The groups of staff codes that identity and passport numbers connect.
WITH RECURSIVE documents AS (
    SELECT DISTINCT staff_code, kind, number
    FROM crew_table UNPIVOT (number FOR kind IN (id_no, passport_code))
    WHERE staff_code <> '' AND regexp_matches(number, '[^0]')
), connected(staff_code, other_code) AS (
    SELECT staff_code, staff_code FROM crew_table WHERE staff_code <> ''
    UNION
    SELECT connected.staff_code, sharer.staff_code
    FROM connected
    JOIN documents AS holder ON holder.staff_code = connected.other_code
    JOIN documents AS sharer USING (kind, number)
)
SELECT staff_code, min(other_code) AS cluster_code, count(*) AS cluster_size FROM connected GROUP BY staff_code
