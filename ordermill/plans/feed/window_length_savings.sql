WITH
-- include: messages
, placed AS (
    SELECT *, (micros // (window_seconds * 1000000) + 1) * window_seconds * 1000000 AS ends
    FROM (SELECT ebeln, epoch_us(arrived_at) AS micros,
              unnest([1, 15, 60, 300, 3600])::BIGINT AS window_seconds FROM changes)
), windows AS (
    SELECT window_seconds, count(*) AS changes, count(DISTINCT ebeln) AS orders,
        sum(ends - micros) AS waited
    FROM placed GROUP BY window_seconds, ends
)
SELECT window_seconds::INT AS window_seconds, sum(changes)::BIGINT AS changes,
    sum(orders)::BIGINT AS refreshes, count(*) AS busy_windows, max(orders) AS peak_orders,
    sum(waited) / sum(changes) / 1e6 AS mean_wait_seconds
FROM windows GROUP BY ALL
