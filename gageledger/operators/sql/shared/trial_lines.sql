-- The trial matrix.
WITH lines AS (
    SELECT record_id, nominal, min(place) FILTER (trial = 1) AS first_place,
        max(text) FILTER (trial = 1) AS trial_1,
        max(text) FILTER (trial = 2) AS trial_2,
        max(text) FILTER (trial = 3) AS trial_3,
        try_cast(regexp_extract(nominal, '^[+-]?(\d+\.?\d*|\.\d+)$') AS DECIMAL(38, 22)) AS number
    FROM trial_values
    GROUP BY record_id, nominal
)
SELECT record_id, nominal,
    row_number() OVER (
        PARTITION BY record_id ORDER BY number NULLS LAST, if(number IS NULL, nominal, ''), first_place
    )::INT AS position,
    trial_1, trial_2, trial_3
FROM lines
WHERE first_place IS NOT NULL
