"""Data quality checks for each stage: responses, lake files, snapshots and client names."""
