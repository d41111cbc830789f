WITH
-- include: messages
, placed AS (
    SELECT ebeln,
        time_bucket(INTERVAL 15 SECOND, commit_time, TIMESTAMPTZ '1970-01-01 00:00:00+00')
            AS window_start,
        arrived_at > window_start + INTERVAL 615 SECOND AS late
    FROM changes WHERE commit_time IS NOT NULL
)
SELECT window_start, ebeln,
    count(*) FILTER (NOT late) AS on_time_changes, count(*) FILTER (late) AS late_changes
FROM placed GROUP BY ALL
