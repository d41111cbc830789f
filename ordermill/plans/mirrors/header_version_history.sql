WITH
-- include: messages
, applied AS (
    SELECT *, succession AS position, operation IS NOT DISTINCT FROM 'DELETE' AS removes
    FROM changes WHERE change_sequence IS NOT NULL
),
-- include: mirror_versions
, starts AS (
    SELECT *, [bsart, loekz, lifnr, waers, reswk, frgke, removes::VARCHAR] AS state
    FROM header_versions
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY ebeln ORDER BY position)
)
SELECT starts.ebeln, (row_number() OVER in_order)::INT AS version_no,
    bsart, loekz, lifnr, waers, reswk, frgke, removes AS is_deleted,
    change_sequence AS from_sequence, commit_time AS valid_from,
    lead(commit_time) OVER in_order AS valid_to, lead(position) OVER in_order IS NULL AS is_current
FROM starts LEFT JOIN changes ON succession = position
WINDOW in_order AS (PARTITION BY starts.ebeln ORDER BY position)
