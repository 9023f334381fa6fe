SELECT id AS master_id, serial_number, count(*) FILTER (depth = 1) AS direct_dependents,
    count(*) AS all_dependents, max(depth) AS max_depth
FROM master_paths JOIN gages ON id = reached
WHERE depth > 0
GROUP BY id, serial_number
