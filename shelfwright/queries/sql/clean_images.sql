SELECT ingest_seq, image_url FROM records_clean
