WITH
-- include: messages
, chain AS (
    SELECT *, lag(image) OVER in_order AS previous_image,
        lag(change_sequence) OVER in_order AS previous_sequence
    FROM (FROM changes WHERE change_sequence IS NOT NULL
          QUALIFY arrival = min(arrival) OVER (PARTITION BY src_table, row_key, change_sequence))
    WINDOW in_order AS (PARTITION BY src_table, row_key ORDER BY change_sequence)
)
SELECT src_table, row_key, change_sequence, previous_sequence,
    list_sort(list(DISTINCT field_name)) AS differing_fields
FROM chain JOIN field_config USING (src_table)
WHERE operation = 'UPDATE' AND field_name <> 'ATT_Rep_Time'
  AND before_image[field_name] <> previous_image[field_name]
GROUP BY ALL
