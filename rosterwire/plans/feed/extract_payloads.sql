-- Each text message's payload and the fault of its envelope.
WITH opened AS (
    SELECT seq, body, list_filter(string_split(body, '<TopicData><![CDATA['), lambda piece: piece <> '') AS pieces
    FROM queue_text WHERE body <> ''
), closed AS (
    SELECT *, string_split(ltrim(pieces[2], chr(65279)), ']]></TopicData>') AS parts FROM opened
)
SELECT seq,
    CASE WHEN NOT contains(body, '<TopicData><![CDATA[') THEN 'no_open'
        WHEN len(pieces) < 2 AND starts_with(body, '<TopicData><![CDATA[') THEN 'no_prefix'
        WHEN len(pieces) < 2 THEN 'empty_body'
        WHEN len(pieces) > 2 THEN 'extra_open'
        WHEN len(parts) = 1 THEN 'no_close'
        WHEN len(parts) > 2 THEN 'extra_close'
        ELSE 'ok' END AS frame_status,
    CASE WHEN len(pieces) >= 2
        THEN ltrim(coalesce(list_filter(parts, lambda part: part <> '')[1], ''), chr(65279)) END AS payload
FROM closed
