-- The columns of the golden table, in table order, from item, delivery, line, shipping and header.
i.ebeln AS po_doc, i.ebelp AS po_doc_item_num, d.belnr AS delv_doc,
i.loekz AS po_line_delete_ind, i.aedat AS po_line_mod_date, i.matnr AS mtrl,
i.werks AS recv_plant, i.lgort AS sto_line_stor_loc, i.menge AS po_line_qty,
i.meins AS po_line_qty_uom, i.bprme AS po_line_net_price_amt_uom,
i.netpr AS po_line_net_price_amt, i.elikz AS po_line_complete_ind, i.pstyp AS po_line_cat,
i.evers AS delv_doc_ship_instructions,
(SELECT evtxt FROM t027b t WHERE t.evers = i.evers AND t.spras = 'E') AS sto_ship_instrn,
i.bstae AS confirmation_control_key,
(SELECT bsbez FROM t163m t WHERE t.bstae = i.bstae AND t.spras = 'E') AS sto_ship_descr,
i.eglkz AS sto_line_final_delv_ind, i.kztlf AS sto_line_part_delv_ind,
l.etenr AS po_line_sched_line_item, l.eindt AS po_line_sched_delv_date,
l.menge AS po_line_sched_qty, l.wemng AS po_line_sched_delv_qty,
l.uzeit AS po_line_sched_delv_time, s.lprio AS sto_line_delv_priority,
s.vsbed AS sto_line_ship_condition, h.bsart AS po_type, h.loekz AS po_delete_ind,
h.aedat AS po_create_date, h.ernam AS po_create_userid, h.lifnr AS vend_name1,
h.waers AS po_crn, h.bedat AS po_doc_date, h.reswk AS ship_plant,
if(i.menge = 0, 0, i.netpr::DOUBLE / i.menge::DOUBLE) AS net_price_unit_amt,
if(i.menge <> 0, round(i.netpr)::BIGINT, NULL) AS sto_line_sched_line_net_price_amt
