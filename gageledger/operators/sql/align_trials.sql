SELECT * EXCLUDE (position) FROM trial_lines
