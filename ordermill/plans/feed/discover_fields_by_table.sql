WITH
-- include: messages
, held AS (
    SELECT src_table, arrival, unnest(map_keys(image)) AS field_name,
        generate_subscripts(map_keys(image), 1) AS place
    FROM messages WHERE src_table IS NOT NULL
)
SELECT src_table, field_name, arg_min(place, arrival)::INT AS field_pos, count(*) AS messages
FROM held GROUP BY ALL
