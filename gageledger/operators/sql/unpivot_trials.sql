SELECT record_id, nominal, trial, text FROM trial_values
