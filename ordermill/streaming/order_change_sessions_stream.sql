WITH
-- include: messages
, marked AS (
    SELECT *, arrived_at > lag(arrived_at) OVER (PARTITION BY ebeln ORDER BY arrival)
                           + INTERVAL 5 MINUTE AS starts
    FROM changes
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY ebeln ORDER BY arrival) AS session
    FROM marked
)
SELECT ebeln, min(arrived_at) AS first_at, max(arrived_at) AS last_at, count(*) AS changes,
    count(DISTINCT src_table)::INT AS table_count
FROM numbered GROUP BY ebeln, session
