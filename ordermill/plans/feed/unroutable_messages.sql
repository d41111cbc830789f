WITH
-- include: messages
SELECT partition_id, msg_offset, src_table,
    CASE WHEN regexp_full_match(src_table, ' *[Ee][Kk]([Kk][Oo]|[Pp][OoVv]|[Ee][Tt]|[Bb][Ee]) *')
         THEN upper(trim(src_table)) END AS likely_table,
    msg_value
FROM messages WHERE outcome = 'unknown_table'
