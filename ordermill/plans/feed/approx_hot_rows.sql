WITH
-- include: messages
SELECT src_table, row_key, count(*) AS approx_upserts,
    (sum(count(*)) OVER ())::BIGINT AS total_upserts
FROM feed_rows WHERE outcome = 'stored' GROUP BY src_table, row_key
QUALIFY approx_upserts >= 0.005 * total_upserts
