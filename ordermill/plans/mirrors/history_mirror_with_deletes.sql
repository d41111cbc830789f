WITH
-- include: messages
, applied AS (
    SELECT *, succession AS position, operation IS NOT DISTINCT FROM 'DELETE' AS removes
    FROM changes
),
-- include: changed_mirrors
SELECT * EXCLUDE (position, removes) FROM history
