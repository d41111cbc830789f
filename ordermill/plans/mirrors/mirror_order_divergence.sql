WITH
-- include: messages
, held AS (
    FROM changes QUALIFY arrival = max(arrival) OVER (PARTITION BY src_table, row_key)
)
SELECT src_table, row_key, held.partition_id, held.msg_offset, held.change_sequence AS held_sequence,
    max(newer.change_sequence) AS newest_sequence,
    count(DISTINCT newer.change_sequence) AS versions_behind
FROM held JOIN changes newer USING (src_table, row_key)
WHERE newer.change_sequence > held.change_sequence GROUP BY ALL
