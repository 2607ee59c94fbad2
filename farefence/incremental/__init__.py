"""Incremental tables that ingest new files and loads by rewriting only the affected partitions."""
