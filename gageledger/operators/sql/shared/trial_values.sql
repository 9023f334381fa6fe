-- The winning text of each record, nominal and trial.
SELECT record_id, replace(field.name[:-3], '_', '.') AS nominal, try_cast(field.name[-1] AS INT) AS trial,
    last(field.text ORDER BY place) AS text, min(place) AS place
FROM (SELECT record_id, unnest(trial_fields) AS field, generate_subscripts(trial_fields, 1) AS place FROM trial_records)
WHERE field.name[-2:] IN ('_1', '_2', '_3')
GROUP BY ALL
