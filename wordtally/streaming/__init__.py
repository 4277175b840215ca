"""Incremental jobs: file ingest and count tables kept up to date as lines arrive."""
