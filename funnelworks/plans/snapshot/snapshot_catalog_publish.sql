-- Every funnel and week as first reported, except for the one that was run again on the whole logs.
-- uses: snapshot_variants
SELECT * EXCLUDE (variant, kind)
FROM snapshot_variants
WHERE pipeline_id IN (SELECT id FROM funnel_stages)
  AND variant = if(pipeline_id = 2289430 AND dt = DATE '2024-01-08', 'reported', 'on_time')
