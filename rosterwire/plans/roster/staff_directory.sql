-- Each employee's newest known details and number of legs.
WITH numbered AS (
    SELECT *, TRY_CAST(messagesequenceid AS BIGINT) AS message_no
    FROM crew_table
    WHERE regexp_full_match(messagesequenceid, '[0-9]{1,18}') AND staff_code <> ''
)
SELECT staff_code,
    first(staff_name ORDER BY message_no DESC, staff_name DESC) FILTER (staff_name <> '') AS staff_name,
    first(org_code ORDER BY message_no DESC, org_code DESC) FILTER (org_code <> '') AS org_code,
    first(post ORDER BY message_no DESC, post DESC) FILTER (post <> '') AS post,
    first(prank ORDER BY message_no DESC, prank DESC) FILTER (prank <> '') AS prank,
    first(id_no ORDER BY message_no DESC, id_no DESC) FILTER (id_no <> '') AS id_no,
    first(passport_code ORDER BY message_no DESC, passport_code DESC) FILTER (passport_code <> '') AS passport_code,
    first(mobile_tel ORDER BY message_no DESC, mobile_tel DESC) FILTER (mobile_tel <> '') AS mobile_tel,
    max(message_no) AS last_message_no,
    count(DISTINCT (flight_id, mm_leg_id)) FILTER (flight_id <> '' AND mm_leg_id <> '') AS n_legs
FROM numbered GROUP BY staff_code
