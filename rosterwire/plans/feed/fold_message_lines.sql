-- Each text message without its line breaks.
SELECT seq, regexp_replace(body, '[\r\n]', '', 'g') AS line,
    CAST(len(regexp_extract_all(body, '\r\n|\r|\n')) AS INTEGER) AS n_breaks
FROM queue_text WHERE body <> ''
