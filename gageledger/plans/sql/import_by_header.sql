SELECT r.* EXCLUDE (raw_date)
FROM header_records r JOIN header_outcomes USING (src_file)
WHERE reason IS NULL
