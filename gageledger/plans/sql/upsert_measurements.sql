SELECT edit_id, calibration_id, checkpoint, reading_number, e.value, max(m.value) AS old_value,
    if(count(m.id) > 0, 'updated', 'inserted') AS action
FROM judged_edits e LEFT JOIN calibration_measurements m USING (calibration_id, checkpoint, reading_number)
WHERE wins
GROUP BY ALL
