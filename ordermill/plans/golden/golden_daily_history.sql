WITH
-- include: messages
, dated AS (SELECT timezone('UTC', arrived_at)::DATE AS day, arrival FROM changes),
days AS (
    SELECT moment, (SELECT max(arrival) FROM dated WHERE day <= moment) AS upto
    FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS moment
          FROM dated)
), moments AS (
    SELECT ebeln, unnest((SELECT list(days) FROM days), recursive := true)
    FROM (SELECT ebeln FROM ekko UNION SELECT ebeln FROM changes)
), present AS (
    SELECT * EXCLUDE (moment), list(moment) AS held
    FROM (
    -- include: golden_snapshots
    ) GROUP BY ALL
)
SELECT * EXCLUDE (held),
    unnest(list_sort([day FOR day IN held IF NOT list_contains(held, day - 1)])) AS first_day,
    unnest(list_sort([day FOR day IN held IF NOT list_contains(held, day + 1)])) AS last_day
FROM present
