SELECT * REPLACE (
    inventory_on_hand_qty::DOUBLE AS inventory_on_hand_qty,
    inventory_on_order_qty::DOUBLE AS inventory_on_order_qty, waste_qty::DOUBLE AS waste_qty
)
FROM (${landed_inventory})
