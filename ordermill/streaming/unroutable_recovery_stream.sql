WITH
-- include: messages
, kept AS (
    SELECT *, (SELECT any_value(c.src_table) FROM checked_fields c
               WHERE c.src_table = upper(trim(m.src_table, ' '))) AS target_table
    FROM messages m WHERE outcome = 'unknown_table'
), rechecked AS (
    SELECT arrival, target_table,
        CASE WHEN bool_or(problem = 'missing_key') THEN 'missing_key'
             WHEN count(problem) > 0 THEN 'bad_value' END AS failure,
        string_agg(raw_value, '|' ORDER BY key_position) FILTER (kind = 'key') AS target_key
    FROM (SELECT *,
              -- include: field_problem
              AS problem
          FROM (SELECT arrival, target_table, kind, key_position, image[field_name] AS raw_value
                FROM kept JOIN checked_fields c ON c.src_table = target_table))
    GROUP BY ALL
), winners AS (
    SELECT target_table, target_key, max(arrival) AS last_arrival,
        arg_max_null(image['ATT_Rep_Time'], arrival) AS rep_time
    FROM (SELECT arrival, target_table, target_key FROM rechecked WHERE failure IS NULL
          UNION ALL SELECT arrival, src_table, row_key FROM changes)
    JOIN messages USING (arrival) GROUP BY ALL
)
SELECT partition_id, msg_offset, msg_value, target_table,
    CASE WHEN target_table IS NULL THEN 'unknown_table' WHEN failure IS NOT NULL THEN failure
         WHEN arrival < last_arrival THEN 'superseded' ELSE 'applied' END AS result,
    if(failure IS NULL, target_key, NULL) AS row_key, if(failure IS NULL, rep_time, NULL) AS mirror_rep_time
FROM kept LEFT JOIN rechecked USING (arrival, target_table) LEFT JOIN winners USING (target_table, target_key)
