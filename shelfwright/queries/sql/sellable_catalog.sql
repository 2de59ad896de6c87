SELECT * FROM dedup_first WHERE list_price > cost
