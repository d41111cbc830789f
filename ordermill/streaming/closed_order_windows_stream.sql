-- For a first run, which reads the whole feed as one batch.
WITH
-- include: messages
, timed AS (SELECT ebeln, arrived_at, least(commit_time, arrived_at) AS changed_at FROM changes)
SELECT time_bucket(INTERVAL 15 SECOND, changed_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
    window_start + INTERVAL 15 SECOND AS window_end, ebeln, max(arrived_at) AS complete_at
FROM timed GROUP BY window_start, ebeln
HAVING window_end <= (SELECT max(changed_at) FROM timed) - INTERVAL 600 SECOND
