WITH
-- include: messages
, moments AS (
    SELECT ebeln, max(arrival) AS upto,
        time_bucket(INTERVAL 15 SECOND, arrived_at, TIMESTAMPTZ '1970-01-01 00:00:00+00')
            + INTERVAL 15 SECOND AS moment
    FROM changes GROUP BY ALL
)
SELECT * EXCLUDE (moment), moment AS refreshed_at
FROM (
-- include: golden_snapshots
)
QUALIFY moment = max(moment) OVER (
    PARTITION BY po_doc, po_doc_item_num, delv_doc, po_line_sched_line_item)
