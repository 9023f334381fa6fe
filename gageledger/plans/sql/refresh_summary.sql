WITH edited AS (
    SELECT calibration_id, map_from_entries(list((checkpoint || reading_number, value))) AS v
    FROM judged_edits
    WHERE wins AND calibration_id IS NOT NULL AND checkpoint IN ('A', 'B', 'C')
    GROUP BY calibration_id
), compared AS (
    SELECT calibration_id, serial_number, [a1, a2, a3, b1, b2, b3, c1, c2, c3] AS was, if(
        calibration_id IN (SELECT calibration_id FROM delete_requests)
            OR gage_id IN (SELECT gage_id FROM delete_requests),
        NULL,
        [
            coalesce(v['A1'], a1), coalesce(v['A2'], a2), coalesce(v['A3'], a3),
            coalesce(v['B1'], b1), coalesce(v['B2'], b2), coalesce(v['B3'], b3),
            coalesce(v['C1'], c1), coalesce(v['C2'], c2), coalesce(v['C3'], c3)
        ]
    ) AS now
    FROM summary_rows LEFT JOIN edited USING (calibration_id)
)
SELECT calibration_id, serial_number, if(now IS NULL, 'deleted', 'updated') AS action,
    now[1] AS a1, now[2] AS a2, now[3] AS a3, now[4] AS b1, now[5] AS b2, now[6] AS b3,
    now[7] AS c1, now[8] AS c2, now[9] AS c3
FROM compared
WHERE now IS DISTINCT FROM was
