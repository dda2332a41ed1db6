"""Spark jobs for sales-funnel analytics on CRM change logs."""
