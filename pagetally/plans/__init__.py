"""Jobs that write: report files, publishing with archive, ingestion, stores, backfill."""
