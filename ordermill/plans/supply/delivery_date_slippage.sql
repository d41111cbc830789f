WITH
-- include: messages
, applied AS (
    SELECT *, succession AS position, operation IS NOT DISTINCT FROM 'DELETE' AS removes
    FROM changes WHERE change_sequence IS NOT NULL
),
-- include: mirror_versions
, dates AS (
    SELECT *, lag(eindt) OVER (PARTITION BY ebeln, ebelp, etenr ORDER BY position) AS former
    FROM line_versions WHERE NOT removes AND eindt NOT IN (DATE '0101-01-01', DATE '9999-12-31')
)
SELECT ebeln, ebelp, etenr, arg_min(eindt, position) AS first_date,
    arg_max(eindt, position) AS last_date, count(*) FILTER (eindt <> former) AS moves,
    count(*) FILTER (eindt > former) AS postponements, (last_date - first_date)::INT AS slip_days
FROM dates GROUP BY ebeln, ebelp, etenr HAVING moves > 0
