-- The runs of equal values of each employee's unit, grade and passport.
WITH numbered AS (
    SELECT *, TRY_CAST(messagesequenceid AS BIGINT) AS message_no
    FROM crew_table
    WHERE regexp_full_match(messagesequenceid, '[0-9]{1,18}') AND staff_code <> ''
), sent AS (
    SELECT staff_code, detail, message_no AS from_no, max(value) AS detail_value
    FROM numbered UNPIVOT (value FOR detail IN (org_code, prank, passport_code))
    WHERE value <> ''
    GROUP BY ALL
), starts AS (
    SELECT * FROM sent
    QUALIFY detail_value IS DISTINCT FROM lag(detail_value) OVER (PARTITION BY staff_code, detail ORDER BY from_no)
)
SELECT staff_code, detail, from_no, lead(from_no) OVER (PARTITION BY staff_code, detail ORDER BY from_no) AS until_no,
    detail_value
FROM starts
