"""Data quality audits for the logs, the lead cards and the snapshot built from them."""
