-- The main funnel's snapshot for the run date 2024-01-15.
-- uses: snapshot_backfill
SELECT * FROM snapshot_backfill WHERE dt = DATE '2024-01-08'
