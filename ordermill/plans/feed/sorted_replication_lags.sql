WITH
-- include: messages
SELECT timezone('UTC', arrived_at)::DATE AS arrival_day, src_table,
    list_sort(list(floor((epoch_us(arrived_at) - epoch_us(commit_time)) / 1000)::BIGINT)) AS lags
FROM changes WHERE commit_time IS NOT NULL GROUP BY ALL
