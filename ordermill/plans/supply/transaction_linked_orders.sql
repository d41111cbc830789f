WITH RECURSIVE
-- include: messages
, members AS MATERIALIZED (SELECT DISTINCT transaction_id, ebeln FROM changes),
reach(ebeln, other) AS (
    SELECT ebeln, ebeln FROM members
    UNION
    SELECT reach.ebeln, far.ebeln
    FROM reach JOIN members near ON near.ebeln = other JOIN members far USING (transaction_id)
)
SELECT ebeln, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY ebeln
