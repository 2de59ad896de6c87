SELECT * FROM list_fields WHERE list_kind IN ('done_makers', 'done_urls') AND entry <> ''
