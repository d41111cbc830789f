WITH
-- include: messages
, sent AS (
    SELECT src_table, field_name, count(*) AS holding, min(arrived_at) AS first_seen
    FROM (SELECT src_table, arrived_at, unnest(map_keys(image)) AS field_name
          FROM messages WHERE routed)
    GROUP BY ALL
), totals AS (SELECT src_table, count(*) AS total FROM messages WHERE routed GROUP BY ALL)
SELECT src_table, field_name,
    CASE WHEN listed IS NULL THEN 'extra' WHEN holding IS NULL THEN 'never_sent'
         WHEN holding < total THEN 'sometimes_absent' END AS drift,
    coalesce(holding, 0) AS messages_with, total - messages_with AS messages_without, first_seen
FROM sent
FULL JOIN (SELECT DISTINCT src_table, field_name, true AS listed FROM field_config)
    USING (src_table, field_name)
JOIN totals USING (src_table)
WHERE drift IS NOT NULL
