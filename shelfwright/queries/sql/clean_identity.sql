SELECT ingest_seq, jan, part_no, name, item_url, maker, order_no FROM records_clean
