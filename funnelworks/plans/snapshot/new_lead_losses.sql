-- The losses of new leads in the main funnel, for the run date 2024-01-15.
-- uses: snapshot_variants
SELECT * EXCLUDE (variant, kind, type_funnel, reson_refuse, dt)
FROM snapshot_variants
WHERE variant = 'reported' AND kind = 'new_loss' AND pipeline_id = 2289430 AND dt = DATE '2024-01-08'
