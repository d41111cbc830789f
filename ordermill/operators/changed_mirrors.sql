-- include: mirror_versions
, headers AS (
    FROM header_versions QUALIFY position = max(position) OVER (PARTITION BY ebeln) AND NOT removes
), items AS (
    FROM item_versions
    QUALIFY position = max(position) OVER (PARTITION BY ebeln, ebelp) AND NOT removes
), lines AS (
    FROM line_versions
    QUALIFY position = max(position) OVER (PARTITION BY ebeln, ebelp, etenr) AND NOT removes
), shipping AS (
    FROM shipping_versions
    QUALIFY position = max(position) OVER (PARTITION BY ebeln, ebelp) AND NOT removes
), history AS (
    FROM history_versions
    QUALIFY position = max(position) OVER (
        PARTITION BY ebeln, ebelp, zekkn, vgabe, gjahr, belnr, buzei) AND NOT removes
)
