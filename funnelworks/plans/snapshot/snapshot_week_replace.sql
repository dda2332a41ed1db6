-- One week as first reported, and the next as run again on the whole logs.
-- uses: snapshot_variants
SELECT * EXCLUDE (variant, kind)
FROM snapshot_variants
WHERE pipeline_id = 2289430
  AND (variant = 'on_time' AND dt = DATE '2024-01-01' OR variant = 'reported' AND dt = DATE '2024-01-08')
