WITH RECURSIVE lanes AS MATERIALIZED (
    SELECT DISTINCT reswk, werks FROM ekko JOIN ekpo USING (ebeln)
    WHERE bsart IN ('UB', 'STO') AND trim(reswk, ' ') <> '' AND trim(werks, ' ') <> ''
), walks(from_plant, to_plant, hops) AS (
    SELECT reswk, werks, 1 FROM lanes
    UNION
    -- A shortest path leaves no plant twice.
    SELECT from_plant, werks, hops + 1 FROM walks JOIN lanes ON reswk = to_plant
    WHERE hops < (SELECT count(DISTINCT reswk) FROM lanes)
)
SELECT from_plant, to_plant, min(hops) AS hops FROM walks WHERE from_plant <> to_plant GROUP BY ALL
