-- The snapshot rows of every funnel and week: as reported, from on-time log rows only, and under other tag rules.
-- uses: ladder
WITH variants(variant, excluding_tags, on_time_only) AS (
    VALUES ('reported', 2, false), ('on_time', 2, true), ('no_rule', 3, false), ('either_rule', 1, false)
), cards AS (
    SELECT id, pipeline_id, coalesce(name, '') AS name, coalesce(tags, '') AS tags,
           coalesce(contains(tags, 'Лендинг')::INT + contains(tags, 'Заявка с сайта')::INT, 0) AS website_tags
    FROM lead_cards
), logs AS (
    SELECT log.*, variant, excluding_tags, date_trunc('week', updated_at_dt)::DATE AS dt,
           CASE WHEN regexp_full_match(id, '[0-9]{1,18}') THEN id::BIGINT END AS lead_id
    FROM (SELECT *, true AS is_change FROM lead_changes
          UNION ALL BY NAME SELECT *, false AS is_change FROM status_transitions) log
    JOIN variants ON NOT on_time_only OR ts_captured < date_trunc('week', updated_at_dt) + INTERVAL 7 DAYS
    WHERE pipeline_id = try_cast(pipeline_id AS BIGINT)::VARCHAR
      AND CASE WHEN is_change THEN date_trunc('week', created_at_dt) = date_trunc('week', updated_at_dt)
               ELSE created_at_dt < date_trunc('week', updated_at_dt) END
), new_leads AS (
    SELECT logs.*
    FROM logs JOIN ladder anywhere USING (status_id)
    WHERE is_change AND status_id <> '143' AND sort <= 10000
    QUALIFY row_number() OVER (PARTITION BY variant, dt, id, logs.pipeline_id
                               ORDER BY updated_at_dt DESC, sort DESC, status_id DESC, created_at_dt DESC) = 1
), older_leads AS (
    SELECT logs.*, coalesce(reached.pos, 0) AS new_pos, coalesce(origin.pos, 0) AS old_pos
    FROM logs
    LEFT JOIN ladder reached ON reached.pipeline_id = logs.pipeline_id AND reached.status_id = logs.status_id
    LEFT JOIN ladder origin ON origin.pipeline_id = logs.pipeline_id AND origin.status_id = logs.old_status_id
    WHERE NOT is_change AND logs.status_id <> '143'
    QUALIFY row_number() OVER (PARTITION BY variant, dt, id, logs.pipeline_id, old_status_id
                               ORDER BY updated_at_dt DESC, new_pos DESC, created_at_dt DESC) = 1
), losses AS (
    SELECT * FROM logs
    WHERE status_id = '143'
    QUALIFY row_number() OVER (
        PARTITION BY variant, is_change, dt, id, pipeline_id, coalesce(name, ''), coalesce(custom_fields, '')
        ORDER BY updated_at_dt DESC, created_at_dt DESC) = 1
), all_kinds AS (
    SELECT 'new_stages' AS kind, variant, dt, n.status_id AS old_status_id, lead_id, n.pipeline_id, updated_at_dt,
           created_at_dt, rung.status_id AS stage, rung.status_name, card.name, card.tags, '' AS custom_fields
    FROM new_leads n
    JOIN ladder own ON own.pipeline_id = n.pipeline_id AND own.status_id = n.status_id
    JOIN ladder rung ON rung.pipeline_id = n.pipeline_id AND rung.pos <= own.pos
    LEFT JOIN cards card ON card.id = lead_id
    WHERE coalesce(card.website_tags, 0) < excluding_tags
    UNION ALL
    SELECT 'older_stages', variant, dt, old_status_id, lead_id, o.pipeline_id, updated_at_dt,
           created_at_dt, rung.status_id, rung.status_name, card.name, '', ''
    FROM older_leads o
    JOIN ladder rung ON rung.pipeline_id = o.pipeline_id AND rung.pos <= new_pos
                    AND (rung.pos > old_pos OR old_status_id = '143')
    LEFT JOIN (SELECT id, name, min(website_tags) AS website_tags FROM cards GROUP BY id, name) names
           ON names.id::VARCHAR = o.id
    LEFT JOIN cards card ON card.id = lead_id AND card.pipeline_id = rung.funnel_id
    WHERE coalesce(names.website_tags, 0) < excluding_tags
    UNION ALL
    SELECT if(is_change, 'new_loss', 'older_loss'), variant, dt, '143', lead_id, l.pipeline_id, updated_at_dt,
           created_at_dt, '143', 'Закрыто и не реализовано', naming.name, tagging.tags, coalesce(custom_fields, '')
    FROM losses l
    LEFT JOIN cards naming ON naming.id::VARCHAR = l.id
    LEFT JOIN cards tagging ON tagging.id::VARCHAR = l.id
    WHERE coalesce(tagging.website_tags, 0) < excluding_tags
)
SELECT variant, kind, old_status_id, lead_id, try_cast(pipeline_id AS BIGINT) AS pipeline_id, updated_at_dt AS upd,
       created_at_dt, CASE WHEN regexp_full_match(stage, '[0-9]{1,18}') THEN stage::BIGINT END AS voronka,
       status_name, coalesce(name, '') AS name_lead, coalesce(tags, '') AS tags, custom_fields,
       if(date_trunc('week', updated_at_dt) = date_trunc('week', created_at_dt), 'down_funnel', 'up_funnel')
           AS type_funnel,
       split_part(custom_fields, '"', 54) AS reson_refuse, dt
FROM all_kinds
