-- Every version of every mirror row: the given one at position 0, then those in "applied".
header_versions AS (
    SELECT 0::BIGINT AS position, false AS removes,
        ebeln, bsart, loekz, aedat, ernam, lifnr, waers, bedat, reswk, frgke, att_rep_time
    FROM ekko
    UNION ALL
    SELECT position, removes, ebeln, image['BSART'], image['LOEKZ'],
        try_cast(image['AEDAT'] AS DATE), image['ERNAM'], image['LIFNR'], image['WAERS'],
        try_cast(image['BEDAT'] AS DATE), image['RESWK'], image['FRGKE'], image['ATT_Rep_Time']
    FROM applied WHERE src_table = 'EKKO'
), item_versions AS (
    SELECT 0::BIGINT AS position, false AS removes, ebeln, ebelp, loekz, aedat, matnr, werks, lgort,
        menge, meins, bprme, netpr, elikz, pstyp, evers, bstae, eglkz, kztlf, att_rep_time
    FROM ekpo
    UNION ALL
    SELECT position, removes, ebeln, image['EBELP'], image['LOEKZ'],
        try_cast(image['AEDAT'] AS DATE), image['MATNR'], image['WERKS'], image['LGORT'],
        try_cast(image['MENGE'] AS DECIMAL(13, 3)), image['MEINS'], image['BPRME'],
        try_cast(image['NETPR'] AS DECIMAL(11, 2)), image['ELIKZ'], image['PSTYP'], image['EVERS'],
        image['BSTAE'], image['EGLKZ'], image['KZTLF'], image['ATT_Rep_Time']
    FROM applied WHERE src_table = 'EKPO'
), line_versions AS (
    SELECT 0::BIGINT AS position, false AS removes,
        ebeln, ebelp, etenr, eindt, menge, wemng, uzeit, att_rep_time
    FROM eket
    UNION ALL
    SELECT position, removes, ebeln, image['EBELP'], image['ETENR'],
        try_cast(image['EINDT'] AS DATE), try_cast(image['MENGE'] AS DECIMAL(13, 3)),
        try_cast(image['WEMNG'] AS DECIMAL(13, 3)), image['UZEIT'], image['ATT_Rep_Time']
    FROM applied WHERE src_table = 'EKET'
), shipping_versions AS (
    SELECT 0::BIGINT AS position, false AS removes,
        ebeln, ebelp, vstel, lprio, route, vsbed, att_rep_time
    FROM ekpv
    UNION ALL
    SELECT position, removes, ebeln, image['EBELP'], image['VSTEL'], image['LPRIO'],
        image['ROUTE'], image['VSBED'], image['ATT_Rep_Time']
    FROM applied WHERE src_table = 'EKPV'
), history_versions AS (
    SELECT 0::BIGINT AS position, false AS removes, ebeln, ebelp, zekkn, vgabe, gjahr, belnr, buzei,
        bewtp, bwart, menge, budat, att_rep_time
    FROM ekbe
    UNION ALL
    SELECT position, removes, ebeln, image['EBELP'], image['ZEKKN'], image['VGABE'],
        image['GJAHR'], image['BELNR'], image['BUZEI'], image['BEWTP'], image['BWART'],
        try_cast(image['MENGE'] AS DECIMAL(13, 3)), image['BUDAT'], image['ATT_Rep_Time']
    FROM applied WHERE src_table = 'EKBE'
)
