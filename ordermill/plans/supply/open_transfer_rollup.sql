WITH golden_lines AS (
    SELECT DISTINCT * EXCLUDE (delv_doc),
        greatest(coalesce(po_line_sched_qty, 0) - coalesce(po_line_sched_delv_qty, 0), 0) AS owed
    FROM (
    -- include: given_golden
    )
    WHERE trim(concat(po_delete_ind, po_line_delete_ind), ' ') = ''
)
SELECT ['lane', 'plant', NULL, 'unit'][grouping(ship_plant, recv_plant) + 1] AS total_level,
    po_line_qty_uom AS uom, ship_plant, recv_plant, count(*) AS line_count,
    coalesce(sum(po_line_sched_qty), 0)::DECIMAL(23, 3) AS scheduled_qty,
    sum(owed)::DECIMAL(23, 3) AS open_qty,
    coalesce(sum(owed) FILTER (po_line_sched_delv_date < DATE '2024-03-04'
        AND po_line_sched_delv_date <> DATE '0101-01-01'), 0)::DECIMAL(23, 3) AS overdue_qty
FROM golden_lines GROUP BY po_line_qty_uom, ROLLUP (ship_plant, recv_plant)
