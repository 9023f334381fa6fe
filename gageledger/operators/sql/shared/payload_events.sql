-- Every event of a payload, and whether it comes before the first blank date.
WITH events AS (
    SELECT seq, unnest(document->'$.history[*]') AS event,
        generate_subscripts(document->'$.history[*]', 1)::INT AS event_number
    FROM payload_documents
)
SELECT seq, event_number, event,
    event->>'date' AS raw_date,
    if(
        trimmed(raw_date) SIMILAR TO '\d\d?/\d\d?/\d{4}' AND trimmed(raw_date) NOT LIKE '%0000',
        try_strptime(trimmed(raw_date), '%m/%d/%Y'), NULL
    )::DATE AS date_calibrated,
    trimmed(event->>'by') AS calibrated_by,
    coalesce(nullif(trimmed(event->>'status'), ''), 'PASSED') AS status,
    trimmed(event->>'notes') AS notes,
    bool_and(coalesce(trimmed(raw_date), '') <> '') OVER (PARTITION BY seq ORDER BY event_number) AS kept
FROM events
