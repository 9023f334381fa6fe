SELECT folder, count(*) AS files,
    coalesce(min(exact), min(name) FILTER (name GLOB 'calibration_template_v2*.xlsx')) AS normalized_pick,
    coalesce(min(exact), min(name) FILTER (name GLOB 'calibration_template*.xlsx')) AS snapshot_pick,
    min(exact) AS header_pick
FROM (
    SELECT coalesce(array_to_string(split(src_file, '/')[:-2], '/'), '') AS folder, split(src_file, '/')[-1] AS name,
        if(name = 'calibration_template_v2.xlsx', name, NULL) AS exact
    FROM workbooks
)
GROUP BY folder
