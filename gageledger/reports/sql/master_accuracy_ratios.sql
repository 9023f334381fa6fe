SELECT m.id AS master_id, m.serial_number, count(*) AS calibrations,
    count(*) FILTER (reading(g.graduation) < 4 * reading(m.graduation)) AS below_ratio,
    min((reading(g.graduation) * 100000)::BIGINT / (reading(m.graduation) * 100000)::BIGINT) AS worst_ratio
FROM calibrations JOIN gages g ON g.id = gage_id JOIN gages m ON m.serial_number = nullif(sn_gage_used_to_cal, '')
WHERE reading(g.graduation) > 0 AND reading(m.graduation) > 0
GROUP BY ALL
