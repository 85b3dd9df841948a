-- The table without personal details, with salted tokens for the two identifiers.
SELECT * EXCLUDE (
        staff_code, id_no, fxw_id, staff_name, eng_surname, eng_name, license_no, board_card_no, passport_code,
        visa_code, birthday, mobile_tel, p_code
    ),
    sha256('demo-salt:' || nullif(staff_code, '')) AS staff_token, sha256('demo-salt:' || nullif(id_no, '')) AS id_token
FROM crew_table
