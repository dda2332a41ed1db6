-- Groups of leads joined by shared contacts, found by spreading the smallest id until nothing changes.
-- uses: field_values
WITH RECURSIVE saved AS (
    SELECT DISTINCT id::BIGINT AS lead_id, custom_fields FROM lead_changes WHERE regexp_full_match(id, '[0-9]{1,18}')
), contacts AS (
    SELECT DISTINCT lead_id, field_id,
           if(field_id = 505, regexp_replace(field_value, '[^0-9]', '', 'g'), lower(trim(field_value, ' '))) AS contact
    FROM saved JOIN field_values USING (custom_fields)
    WHERE field_id = 505 AND contact <> '' OR field_id = 506 AND contains(field_value, '@')
), links AS (
    SELECT DISTINCT one.lead_id, other.lead_id AS partner
    FROM contacts one JOIN contacts other USING (field_id, contact)
), smallest(lead_id, group_id) USING KEY (lead_id) AS (
    SELECT DISTINCT lead_id, lead_id FROM saved
    UNION ALL
    SELECT partner, min(changed.group_id)
    FROM smallest changed
    JOIN links USING (lead_id)
    JOIN recurring.smallest known ON known.lead_id = partner AND changed.group_id < known.group_id
    GROUP BY partner
)
SELECT lead_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM smallest
