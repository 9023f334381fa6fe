WITH accepted AS (
    SELECT *, arg_max(attributes, seq) OVER (PARTITION BY serial_number) AS final_attributes
    FROM judged_payloads
    WHERE reason IS NULL
), cells AS (
    SELECT seq, event_number, map_from_entries(list((checkpoint || reading_number, value))) AS v, count(*) AS n
    FROM payload_readings
    GROUP BY ALL
)
SELECT seq, event_number, serial_number, final_attributes.*, sn_gage_used_to_cal,
    date_calibrated, calibrated_by, status, notes,
    checkpoint_a_value, v['A1'] AS a1, v['A2'] AS a2, v['A3'] AS a3,
    checkpoint_b_value, v['B1'] AS b1, v['B2'] AS b2, v['B3'] AS b3,
    checkpoint_c_value, v['C1'] AS c1, v['C2'] AS c2, v['C3'] AS c3,
    coalesce(n, 0) AS measurements
FROM accepted JOIN payload_events USING (seq) LEFT JOIN cells USING (seq, event_number)
WHERE kept
