SELECT ingest_seq, made_to_order, special_order, order_unit, stock, proper_stock FROM records_clean
