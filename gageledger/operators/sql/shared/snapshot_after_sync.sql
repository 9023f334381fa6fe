-- The flat table once the sheet rows have been merged into it. New rows may get any unused id, so theirs is null here.
SELECT *, 'kept' AS action FROM gage_snapshot ANTI JOIN snapshot_rows USING (serial_number)
UNION ALL BY NAME
SELECT w.* EXCLUDE (wins), s.id, TIMESTAMP '2027-01-01' AS updated_at, if(s.id IS NULL, 'inserted', 'updated') AS action
FROM snapshot_rows w LEFT JOIN gage_snapshot s USING (serial_number)
WHERE wins
