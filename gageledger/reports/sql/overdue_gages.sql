SELECT g.id AS gage_id, serial_number, gage_type, if(count(c.id) = 0, 'never', 'overdue') AS state,
    max(date_calibrated) AS last_date, last_date + 365 AS due_date, (DATE '2026-01-01' - due_date)::INT AS days_overdue
FROM gages g LEFT JOIN calibrations c ON c.gage_id = g.id AND date_calibrated <= DATE '2026-01-01'
GROUP BY g.id, serial_number, gage_type
HAVING last_date IS NULL OR due_date < DATE '2026-01-01'
