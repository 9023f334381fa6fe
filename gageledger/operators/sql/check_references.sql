SELECT edit_id, calibration_id FROM judged_edits WHERE NOT linked
