SELECT nominal, count(*) AS records, sum(list_count(v))::BIGINT AS readings,
    (sum(list_sum(v)) * 100000)::DOUBLE / readings / 100000 AS mean_reading,
    count(*) FILTER (list_count(v) = 3) AS complete_records,
    (sum(list_max(v) - list_min(v)) FILTER (list_count(v) = 3) * 100000)::DOUBLE / complete_records / 100000
        AS mean_range
FROM (SELECT nominal, [reading(text) FOR text IN [trial_1, trial_2, trial_3]] AS v FROM trial_lines)
GROUP BY nominal
