-- Every funnel's snapshot for the run date 2024-01-15.
-- uses: snapshot_variants
SELECT * EXCLUDE (variant, kind)
FROM snapshot_variants
WHERE variant = 'reported' AND dt = DATE '2024-01-08' AND pipeline_id IN (SELECT id FROM funnel_stages)
