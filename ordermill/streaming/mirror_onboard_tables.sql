WITH
-- include: messages
, added_fields(src_table, field_name, kind, key_position) AS (
    VALUES ('EKES', 'EBELN', 'key', 1), ('EKES', 'EBELP', 'key', 2), ('EKES', 'ETENS', 'key', 3),
        ('EKES', 'MENGE', 'quantity', 0), ('EKES', 'EINDT', 'date', 0),
        ('EKKN', 'EBELN', 'key', 1), ('EKKN', 'EBELP', 'key', 2), ('EKKN', 'ZEKKN', 'key', 3),
        ('EKKN', 'MENGE', 'quantity', 0)
), storable AS (
    SELECT arrival, string_agg(raw_value, '|' ORDER BY key_position) FILTER (kind = 'key') AS added_key
    FROM (SELECT arrival, kind, key_position, image[field_name] AS raw_value
          FROM messages JOIN added_fields USING (src_table))
    GROUP BY arrival
    HAVING count(
        -- include: field_problem
    ) = 0
), derived AS (
    SELECT src_table, list(field_name ORDER BY field_name) AS field_names
    FROM (SELECT src_table, unnest(map_keys(image)) AS field_name FROM messages
          WHERE arrived_at < TIMESTAMPTZ '2024-03-11 00:00:00+00'
          EXCEPT SELECT src_table, field_name FROM added_fields)
    GROUP BY src_table
)
SELECT src_table, added_key AS row_key, try_cast(image['MENGE'] AS DECIMAL(13, 3)) AS menge,
    if(src_table = 'EKES', try_cast(image['EINDT'] AS DATE), NULL) AS eindt, partition_id, msg_offset,
    [{'field_name': field, 'field_value': image[field]} FOR field IN coalesce(field_names, [])] AS other_fields
FROM messages JOIN storable USING (arrival) LEFT JOIN derived USING (src_table)
QUALIFY arrival = max(arrival) OVER (PARTITION BY src_table, added_key)
