SELECT 'sheet' AS feed, status, count(*) AS calibrations FROM valid_rows GROUP BY status
UNION ALL
SELECT 'payload', status, count(*)
FROM judged_payloads JOIN payload_events USING (seq)
WHERE reason IS NULL AND kept
GROUP BY status
