"""End-to-end batch jobs: ingest, Gold refresh and backfill, replay, publishing and table upkeep."""
