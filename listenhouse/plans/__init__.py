"""Jobs that write data: setup, extraction, loading, backfills and table maintenance."""
