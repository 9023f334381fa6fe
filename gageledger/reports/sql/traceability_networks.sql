WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT unnest([g.id, m.id]) AS a, unnest([m.id, g.id]) AS b
    FROM calibrations JOIN gages g ON g.id = gage_id JOIN gages m ON m.serial_number = nullif(sn_gage_used_to_cal, '')
), reach AS (
    SELECT id AS origin, id AS gage_id FROM gages
    UNION
    SELECT origin, b FROM reach JOIN links ON a = gage_id WHERE b > origin
)
SELECT gage_id, min(origin) AS network_id, count(*) OVER (PARTITION BY min(origin)) AS network_size
FROM reach
GROUP BY gage_id
