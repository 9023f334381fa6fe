WITH standing AS (
    SELECT gage_type, date_calibrated + 365 AS due_date,
        c.id IS NULL OR coalesce(lower(status) = 'failed', false) OR due_date < DATE '2026-01-01' AS is_backlog
    FROM gages g LEFT JOIN calibrations c ON c.gage_id = g.id AND date_calibrated <= DATE '2026-01-01'
    QUALIFY row_number() OVER (PARTITION BY g.id ORDER BY date_calibrated DESC, c.id DESC) = 1
)
SELECT date_trunc('month', if(is_backlog, DATE '2026-01-01', due_date))::DATE AS month_start, gage_type,
    count(*) AS gages_due, count(*) FILTER (is_backlog) AS backlog
FROM standing
GROUP BY ALL
