WITH
-- include: messages
, applied AS (SELECT *, succession AS position, false AS removes FROM changes),
-- include: changed_mirrors
SELECT lines.* EXCLUDE (position, removes), change_sequence
FROM lines LEFT JOIN changes ON succession = position
