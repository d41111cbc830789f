WITH
-- include: given_mirrors
-- include: golden_rows
