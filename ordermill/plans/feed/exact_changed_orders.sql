WITH
-- include: messages
SELECT arrival_day, coalesce(src_table, 'ALL') AS src_table, count(DISTINCT ebeln) AS orders
FROM (SELECT timezone('UTC', arrived_at)::DATE AS arrival_day, src_table, ebeln FROM changes)
GROUP BY GROUPING SETS ((arrival_day, src_table), (arrival_day))
