WITH
-- include: messages
SELECT partition_id, msg_offset, arrived_at, src_table, row_key, change_sequence
FROM changes
QUALIFY change_sequence IS NULL
     OR arrival = min(arrival) OVER (PARTITION BY src_table, row_key, change_sequence)
