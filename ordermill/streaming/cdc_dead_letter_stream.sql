WITH
-- include: messages
SELECT partition_id, msg_offset, arrived_at, src_table, outcome AS reason, msg_value
FROM messages WHERE outcome NOT IN ('stored', 'unknown_table')
