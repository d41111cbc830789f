WITH
-- include: messages
SELECT partition_id, msg_offset, json_extract_string(envelope, '$.magic') AS magic,
    json_extract_string(envelope, '$.type') AS msg_type, src_table, ebeln, operation,
    change_sequence, commit_time,
    json_extract_string(envelope, '$.message.headers.streamPosition') AS stream_position,
    transaction_id, before_image IS NOT NULL AS has_before
FROM messages WHERE envelope IS NOT NULL
