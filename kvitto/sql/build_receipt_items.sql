SELECT receipt_id || '#' || item_position AS receipt_item_id, * FROM receipt_items
