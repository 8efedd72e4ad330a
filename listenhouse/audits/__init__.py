"""Data quality checks that report, but never fix, problems in landed, staged and stored data."""
