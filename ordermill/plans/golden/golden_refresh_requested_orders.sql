SELECT * FROM (
-- include: given_golden
) WHERE po_doc IN (SELECT ebeln FROM refresh_requests)
