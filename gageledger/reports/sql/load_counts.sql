SELECT src_file, count(*) AS total_rows,
    count(*) FILTER (found) AS found,
    count(*) FILTER (found AND too_long) AS too_long,
    count(*) FILTER (found AND bad_date) AS bad_date,
    count(*) FILTER (found AND bad_reading) AS bad_reading,
    count(*) FILTER (found AND errors = '') AS imported,
    count(*) FILTER (found AND NOT too_long) AS synced,
    count(*) FILTER (found AND NOT too_long AND snapshot_date IS NULL) AS synced_without_date
FROM judged_rows
GROUP BY src_file
