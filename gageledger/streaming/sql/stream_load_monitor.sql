SELECT received_at::DATE AS received_day, count(*) AS total_rows, count(*) FILTER (NOT found) AS skipped,
    count(*) FILTER (found AND errors = '') AS accepted, count(*) FILTER (found AND errors <> '') AS rejected,
    rejected / nullif(accepted + rejected, 0) AS reject_rate
FROM judged_rows
GROUP BY received_day
