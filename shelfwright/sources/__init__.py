"""Readers and writers: crawl tables, worker files, lists, snapshots and exports."""
