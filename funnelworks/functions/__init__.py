"""Column expressions for CRM values: ids, timestamps, statuses, tags and custom fields."""
