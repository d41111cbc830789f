WITH
-- include: messages
, inserts AS (FROM changes WHERE operation = 'INSERT')
SELECT i.partition_id, i.msg_offset, i.ebeln, i.image['EBELP'] AS ebelp, h.image['BSART'] AS bsart,
    h.arrived_at AS header_at, i.arrived_at < h.arrived_at AS item_first
FROM (FROM inserts WHERE src_table = 'EKPO') i
LEFT JOIN (FROM inserts WHERE src_table = 'EKKO') h
    ON h.ebeln = i.ebeln AND abs(epoch_us(h.arrived_at) - epoch_us(i.arrived_at)) <= 60000000
QUALIFY row_number() OVER (PARTITION BY i.arrival ORDER BY h.arrival) = 1
