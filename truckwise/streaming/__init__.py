"""Incremental jobs: bucketed upserts of the cleaned readings, streaming ingest and streaming alerts."""
