-- The main funnel's snapshot for every week.
-- uses: snapshot_variants
SELECT * EXCLUDE (variant, kind) FROM snapshot_variants WHERE variant = 'reported' AND pipeline_id = 2289430
