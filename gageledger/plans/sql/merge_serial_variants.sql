WITH keyed AS (
    SELECT id, serial_number, translate(
        regexp_replace(serial_number, '[^\p{L}\p{Nd}]', '', 'g'),
        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
    ) AS match_key
    FROM gages
)
SELECT id AS gage_id, serial_number, match_key,
    min(id) OVER same_key AS survivor_id, arg_min(serial_number, id) OVER same_key AS survivor_serial,
    (SELECT count(*) FROM calibrations c WHERE c.gage_id = keyed.id) AS calibrations_moved
FROM keyed
WHERE match_key <> ''
WINDOW same_key AS (PARTITION BY match_key)
QUALIFY id > survivor_id
