WITH
-- include: messages
SELECT src_table, msg_key, msg_value, topic, partition_id, msg_offset, arrived_at
FROM feed_rows WHERE routed
