"""Load jobs that build typed, deduplicated and merged tables from the raw logs and cards."""
