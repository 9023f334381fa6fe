SELECT edit_id, 'required' AS rule FROM judged_edits WHERE checkpoint IS NULL OR reading_number IS NULL
UNION ALL
SELECT edit_id, 'length' FROM judged_edits WHERE length(checkpoint) > 1
UNION ALL
SELECT edit_id, 'number' FROM judged_edits WHERE raw_value IS NOT NULL AND value IS NULL
UNION ALL
SELECT edit_id, 'reference' FROM judged_edits WHERE NOT linked
UNION ALL
SELECT DISTINCT e.edit_id, 'unique_batch'
FROM judged_edits e JOIN judged_edits other USING (calibration_id, checkpoint, reading_number)
WHERE other.edit_id <> e.edit_id
UNION ALL
SELECT edit_id, 'unique_table'
FROM judged_edits SEMI JOIN calibration_measurements USING (calibration_id, checkpoint, reading_number)
