"""End-to-end jobs. Each can be stopped at any step and restarted without data loss or duplicates."""
