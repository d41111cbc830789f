WITH
-- include: messages
, held AS (
    SELECT src_table, field_name, image[field_name] AS text,
        CASE WHEN text IS NULL THEN 'null' WHEN trim(text, ' ') = '' THEN 'blank'
             WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d') AND text >= '0001'
                  AND try_cast(text AS DATE) IS NOT NULL THEN 'date'
             WHEN regexp_full_match(text, '-?\d+\.\d+') THEN 'decimal'
             WHEN regexp_full_match(text, '-?\d+') THEN 'digits' ELSE 'other' END AS kind
    FROM messages JOIN (SELECT DISTINCT src_table, field_name FROM field_config) USING (src_table)
    WHERE routed
)
SELECT src_table, field_name,
    count(*) FILTER (kind = 'null') AS null_count, count(*) FILTER (kind = 'blank') AS blank_count,
    count(*) FILTER (kind = 'date') AS date_count,
    count(*) FILTER (kind = 'decimal') AS decimal_count,
    count(*) FILTER (kind = 'digits') AS digits_count,
    count(*) FILTER (kind = 'other') AS other_count, max(length(text))::INT AS max_length
FROM held GROUP BY ALL
