"""Read CRM tables and write results."""
