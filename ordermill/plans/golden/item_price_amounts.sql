SELECT ebeln, ebelp, menge, netpr,
    if(menge = 0, 0, netpr::DOUBLE / menge::DOUBLE) AS net_price_unit_amt,
    if(menge <> 0, round(netpr)::BIGINT, NULL) AS line_amount
FROM ekpo
