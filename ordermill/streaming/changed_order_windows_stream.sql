WITH
-- include: messages
SELECT DISTINCT
    time_bucket(INTERVAL 15 SECOND, arrived_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
    window_start + INTERVAL 15 SECOND AS window_end, ebeln
FROM changes
