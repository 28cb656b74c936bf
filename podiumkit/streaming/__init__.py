"""Live result feed: deduplicated ingest, late side output and live reports."""
