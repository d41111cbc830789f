WITH
-- include: messages
SELECT partition_id, msg_offset, field_name, src_table, problem, raw_value
FROM field_findings WHERE problem IS NOT NULL
