-- The golden rows once all changes are upserted in arrival order.
WITH applied AS (SELECT *, arrival AS position, false AS removes FROM changes),
-- include: changed_mirrors
-- include: golden_rows
