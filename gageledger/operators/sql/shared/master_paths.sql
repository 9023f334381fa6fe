-- Every gage that a gage reaches by following current masters, itself included.
WITH RECURSIVE walk AS (
    SELECT id AS gage_id, id AS reached, [id] AS path FROM gages
    UNION ALL
    SELECT w.gage_id, m.master_id, list_append(path, m.master_id)
    FROM walk w JOIN current_masters m ON m.gage_id = w.reached
    WHERE NOT list_contains(path, m.master_id)
)
SELECT gage_id, reached, (len(path) - 1)::INT AS depth FROM walk
