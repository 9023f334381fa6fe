WITH events AS (
    SELECT serial_number, 0 AS feed, position AS turn, final_attributes AS attributes, date_calibrated,
        list_count(readings) AS n
    FROM valid_rows
    UNION ALL
    SELECT serial_number, 1, seq, attributes, date_calibrated,
        (SELECT count(*) FROM payload_readings r WHERE r.seq = e.seq AND r.event_number = e.event_number)
    FROM judged_payloads JOIN payload_events e USING (seq)
    WHERE reason IS NULL AND kept
)
SELECT serial_number, unnest(last(attributes ORDER BY feed, turn)),
    count(*) FILTER (feed = 0) AS sheet_calibrations, count(*) FILTER (feed = 1) AS payload_calibrations,
    sum(n)::BIGINT AS measurements, max(date_calibrated) AS last_date
FROM events
GROUP BY serial_number
