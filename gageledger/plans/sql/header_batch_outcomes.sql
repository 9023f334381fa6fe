SELECT * FROM header_outcomes
