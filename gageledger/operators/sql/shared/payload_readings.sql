-- Every non-null reading under A, B or C.
WITH lists AS (
    SELECT seq, event_number, kept, unnest(['A', 'B', 'C']) AS checkpoint,
        unnest([event->>'$.readings.A[*]', event->>'$.readings.B[*]', event->>'$.readings.C[*]']) AS texts
    FROM payload_events
)
SELECT *, if(trimmed(text) = '', 0, reading(text))::DECIMAL(10, 5) AS value
FROM (SELECT * EXCLUDE (texts), generate_subscripts(texts, 1)::INT AS reading_number, unnest(texts) AS text FROM lists)
WHERE text IS NOT NULL
