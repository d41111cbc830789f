WITH
-- include: messages
, applied AS (
    SELECT *, arrival AS position, false AS removes FROM changes
    WHERE arrived_at < TIMESTAMPTZ '2024-03-11 00:00:00+00'
),
-- include: changed_mirrors
SELECT shipping.* EXCLUDE (position, removes), arrived_at AS changed_at
FROM shipping LEFT JOIN changes ON arrival = position
