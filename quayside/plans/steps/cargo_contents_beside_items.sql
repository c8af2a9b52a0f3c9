SELECT c.* EXCLUDE (peso_liquido), item_codes, item_weight, peso_liquido
FROM cargo_contents c JOIN join_cargo_items i ON i.seq = c.seq
