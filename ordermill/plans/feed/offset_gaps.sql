SELECT partition_id,
    lag(msg_offset) OVER (PARTITION BY partition_id ORDER BY msg_offset) + 1 AS first_missing,
    msg_offset - 1 AS last_missing, msg_offset - first_missing AS missing_count,
    arrived_at AS resumed_at
FROM (SELECT DISTINCT partition_id, msg_offset, arrived_at FROM change_feed)
QUALIFY missing_count > 0
