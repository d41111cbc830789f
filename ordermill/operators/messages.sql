-- feed_rows, messages and changes: the feed with images, headers, outcome and row key.
envelopes AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(msg_value) THEN
                  CASE WHEN json_type(msg_value) = 'OBJECT' THEN msg_value END END AS envelope
    FROM change_feed
), opened AS MATERIALIZED (
    SELECT *,
        CASE WHEN json_type(envelope, '$.message.data') = 'OBJECT' THEN
            map(json_keys(envelope, '$.message.data'),
                json_extract_string(envelope, '$.message.data.*')) END AS image,
        CASE WHEN json_type(envelope, '$.message.beforeData') = 'OBJECT' THEN
            map(json_keys(envelope, '$.message.beforeData'),
                json_extract_string(envelope, '$.message.beforeData.*')) END AS before_image,
        json_extract_string(envelope, '$.message.headers.operation') AS operation,
        json_extract_string(envelope, '$.message.headers.changeSequence') AS raw_sequence,
        json_extract_string(envelope, '$.message.headers.timestamp') AS raw_time,
        json_extract_string(envelope, '$.message.headers.transactionId') AS raw_transaction
    FROM envelopes
), checked_fields(src_table, field_name, kind, key_position) AS (
    VALUES ('EKKO', 'EBELN', 'key', 1), ('EKKO', 'AEDAT', 'date', 0), ('EKKO', 'BEDAT', 'date', 0),
        ('EKPO', 'EBELN', 'key', 1), ('EKPO', 'EBELP', 'key', 2), ('EKPO', 'AEDAT', 'date', 0),
        ('EKPO', 'MENGE', 'quantity', 0), ('EKPO', 'NETPR', 'price', 0),
        ('EKET', 'EBELN', 'key', 1), ('EKET', 'EBELP', 'key', 2), ('EKET', 'ETENR', 'key', 3),
        ('EKET', 'EINDT', 'date', 0), ('EKET', 'MENGE', 'quantity', 0),
        ('EKET', 'WEMNG', 'quantity', 0),
        ('EKPV', 'EBELN', 'key', 1), ('EKPV', 'EBELP', 'key', 2),
        ('EKBE', 'EBELN', 'key', 1), ('EKBE', 'EBELP', 'key', 2), ('EKBE', 'ZEKKN', 'key', 3),
        ('EKBE', 'VGABE', 'key', 4), ('EKBE', 'GJAHR', 'key', 5), ('EKBE', 'BELNR', 'key', 6),
        ('EKBE', 'BUZEI', 'key', 7), ('EKBE', 'MENGE', 'quantity', 0)
), field_findings AS MATERIALIZED (
    SELECT *,
        -- include: field_problem
        AS problem
    FROM (SELECT DISTINCT partition_id, msg_offset, checked_fields.*, image[field_name] AS raw_value
          FROM opened JOIN checked_fields ON src_table = image['Table'])
), verdicts AS (
    SELECT partition_id, msg_offset,
        CASE WHEN bool_or(problem = 'missing_key') THEN 'missing_key'
             WHEN count(problem) > 0 THEN 'bad_value' ELSE 'stored' END AS verdict,
        string_agg(raw_value, '|' ORDER BY key_position) FILTER (kind = 'key') AS row_key
    FROM field_findings GROUP BY ALL
), feed_rows AS MATERIALIZED (
    SELECT opened.*, row_key, image['Table'] AS src_table, image['EBELN'] AS ebeln,
        verdict IS NOT NULL AS routed,
        CASE WHEN envelope IS NULL THEN 'malformed_json'
             WHEN image['Table'] IS NULL THEN 'no_table'
             ELSE coalesce(verdict, 'unknown_table') END AS outcome,
        CASE WHEN regexp_full_match(raw_sequence, '[0-9]{35}')
             THEN raw_sequence END AS change_sequence,
        CASE WHEN raw_time >= '0001' AND regexp_full_match(
                 raw_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}')
             THEN try_cast(raw_time || '+00' AS TIMESTAMPTZ) END AS commit_time,
        CASE WHEN trim(raw_transaction, ' ') <> '' THEN raw_transaction END AS transaction_id
    FROM opened LEFT JOIN verdicts USING (partition_id, msg_offset)
), messages AS MATERIALIZED (
    -- arrival and succession number the messages from 1, in arrival order and in sequence order.
    SELECT *, row_number() OVER (ORDER BY arrived_at, partition_id, msg_offset) AS arrival,
        row_number() OVER (
            ORDER BY change_sequence NULLS FIRST, arrived_at, partition_id, msg_offset) AS succession
    FROM (SELECT * FROM feed_rows
          QUALIFY row_number() OVER (PARTITION BY partition_id, msg_offset) = 1)
), changes AS (SELECT * FROM messages WHERE outcome = 'stored')
