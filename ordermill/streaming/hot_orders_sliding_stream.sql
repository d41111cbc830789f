WITH
-- include: messages
, counts AS (
    SELECT time_bucket(INTERVAL 1 HOUR, arrived_at, TIMESTAMPTZ '1970-01-01 00:00:00+00')
               - to_hours(back) AS window_start, ebeln, count(*) AS changes
    FROM (SELECT arrived_at, ebeln, unnest(range(6)) AS back FROM changes) GROUP BY ALL
)
SELECT window_start,
    (row_number() OVER (PARTITION BY window_start ORDER BY changes DESC, ebeln))::INT AS rank_no,
    ebeln, changes, (sum(changes) OVER (PARTITION BY window_start))::BIGINT AS window_changes
FROM counts QUALIFY rank_no <= 5
