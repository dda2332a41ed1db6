"""The weekly funnel snapshot: one row per stage that a lead passed or newly reached in a week, and per loss."""
