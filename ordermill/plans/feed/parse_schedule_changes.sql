WITH
-- include: messages
SELECT partition_id, msg_offset, operation, change_sequence, ebeln, image['EBELP'] AS ebelp,
    image['ETENR'] AS etenr, try_cast(image['EINDT'] AS DATE) AS eindt,
    try_cast(image['MENGE'] AS DECIMAL(13, 3)) AS menge,
    try_cast(image['WEMNG'] AS DECIMAL(13, 3)) AS wemng,
    image['UZEIT'] AS uzeit, image['ANZSN'] AS anzsn
FROM changes WHERE src_table = 'EKET'
