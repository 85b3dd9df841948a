-- The table with six columns converted, and the names of those whose values don't fit.
WITH converted AS (
    SELECT crew_table AS text, * REPLACE (
        CASE WHEN regexp_full_match(birthday, '(19|20)\d\d-\d\d-\d\d') THEN TRY_CAST(birthday AS DATE) END AS birthday,
        CASE WHEN regexp_full_match(createdatetime, '(19|20)\d\d-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN TRY_CAST(createdatetime || '+00' AS TIMESTAMPTZ) END AS createdatetime,
        CASE WHEN regexp_full_match(fjs_order, '[0-9]{1,9}') THEN CAST(fjs_order AS INTEGER) END AS fjs_order,
        CASE WHEN regexp_full_match(flight_date, '(19|20)\d\d-\d\d-\d\d')
            THEN TRY_CAST(flight_date AS DATE) END AS flight_date,
        CASE WHEN regexp_full_match(op_time, '(19|20)\d\d-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN TRY_CAST(op_time || '+00' AS TIMESTAMPTZ) END AS op_time,
        CASE WHEN regexp_full_match(senddatetime, '(19|20)\d\d-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN TRY_CAST(senddatetime || '+00' AS TIMESTAMPTZ) END AS senddatetime
    )
    FROM crew_table
)
SELECT * EXCLUDE (text), concat_ws(',',
    if(text.birthday <> '' AND birthday IS NULL, 'birthday', NULL),
    if(text.createdatetime <> '' AND createdatetime IS NULL, 'createdatetime', NULL),
    if(text.fjs_order <> '' AND fjs_order IS NULL, 'fjs_order', NULL),
    if(text.flight_date <> '' AND flight_date IS NULL, 'flight_date', NULL),
    if(text.op_time <> '' AND op_time IS NULL, 'op_time', NULL),
    if(text.senddatetime <> '' AND senddatetime IS NULL, 'senddatetime', NULL)
) AS bad_columns
FROM converted
