-- One card per lead, updated from the lead's latest change.
WITH card AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS cards_before
    FROM lead_cards
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY tags DESC NULLS LAST, name DESC NULLS LAST, pipeline_id DESC NULLS LAST) = 1
), logged AS (
    SELECT id::BIGINT AS id, name,
           CASE WHEN regexp_full_match(pipeline_id, '[0-9]{1,18}') THEN pipeline_id::BIGINT END AS funnel_id
    FROM lead_changes
    WHERE regexp_full_match(id, '[0-9]{1,18}')
    QUALIFY row_number() OVER (PARTITION BY id::BIGINT
        ORDER BY updated_at_dt DESC, ts_captured DESC, name DESC NULLS LAST, pipeline_id DESC NULLS LAST) = 1
)
SELECT id, coalesce(funnel_id, card.pipeline_id) AS pipeline_id, coalesce(logged.name, card.name) AS name, tags,
       CASE WHEN card.cards_before IS NULL THEN 'inserted'
            WHEN coalesce(logged.name, card.name) IS DISTINCT FROM card.name
              OR coalesce(funnel_id, card.pipeline_id) IS DISTINCT FROM card.pipeline_id THEN 'updated'
            ELSE 'kept' END AS action,
       coalesce(card.cards_before, 0) AS cards_before
FROM card FULL JOIN logged USING (id)
