WITH
-- include: messages
, applied AS (
    SELECT *, succession AS position, operation IS NOT DISTINCT FROM 'DELETE' AS removes
    FROM changes WHERE commit_time < TIMESTAMPTZ '2024-03-11 00:00:00+00'
),
-- include: changed_mirrors
-- include: golden_rows
