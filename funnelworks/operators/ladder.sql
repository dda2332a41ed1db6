-- Each funnel's stages that have a numeric sort value, with their positions from 1.
SELECT id AS funnel_id, id::VARCHAR AS pipeline_id, status_id, status_name, status_sort::BIGINT AS sort,
       row_number() OVER (PARTITION BY id ORDER BY status_sort::BIGINT, status_id)::INT AS pos
FROM funnel_stages
WHERE regexp_full_match(status_sort, '[0-9]{1,18}')
