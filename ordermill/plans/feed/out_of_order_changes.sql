WITH
-- include: messages
SELECT c.partition_id, c.msg_offset, c.src_table, c.row_key, c.change_sequence,
    max(earlier.change_sequence) AS newer_sequence,
    bool_or(earlier.change_sequence = c.change_sequence) AS is_resend
FROM changes c JOIN changes earlier
    ON earlier.src_table = c.src_table AND earlier.row_key = c.row_key AND earlier.arrival < c.arrival
GROUP BY ALL HAVING newer_sequence > c.change_sequence
