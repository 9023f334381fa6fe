SELECT name, count(*) AS fields, replace(name[:-3], '_', '.') AS nominal, name[-1]::INT AS trial
FROM (SELECT unnest(trial_fields).name AS name FROM trial_records)
WHERE name[-2:] IN ('_1', '_2', '_3')
GROUP BY name
