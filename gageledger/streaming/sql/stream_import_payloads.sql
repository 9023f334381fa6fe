WITH cells AS (
    SELECT seq, count(*) AS n, sum(value) AS total FROM payload_readings WHERE kept GROUP BY seq
)
SELECT serial_number, max(seq) AS last_seq, unnest(arg_max(attributes, seq)), count(*) AS payloads,
    sum(kept_events)::BIGINT AS calibrations_added, coalesce(sum(n), 0)::BIGINT AS measurements_added,
    sum(total)::DECIMAL(28, 5) AS value_sum
FROM judged_payloads LEFT JOIN cells USING (seq)
WHERE reason IS NULL
GROUP BY serial_number
