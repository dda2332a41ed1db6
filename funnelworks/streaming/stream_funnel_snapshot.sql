-- Once both logs are exhausted, the live snapshot is that of the whole history.
-- uses: snapshot_backfill
SELECT * FROM snapshot_backfill
