SELECT receipt_id, item_position, purchase_date FROM receipt_items WHERE purchase_date >= DATE '2020-08-20'
