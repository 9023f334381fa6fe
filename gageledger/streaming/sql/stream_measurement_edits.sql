SELECT edit_id, calibration_id, checkpoint, reading_number, value, edits FROM judged_edits WHERE wins
