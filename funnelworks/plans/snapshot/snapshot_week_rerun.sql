-- A rerun into an empty table stores what the first run would have.
-- uses: weekly_funnel_snapshot
SELECT * FROM weekly_funnel_snapshot
