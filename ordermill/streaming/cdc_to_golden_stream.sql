WITH
-- include: messages
, new_rows AS (
-- include: final_golden
)
SELECT * FROM new_rows WHERE po_doc IN (SELECT ebeln FROM changes)
