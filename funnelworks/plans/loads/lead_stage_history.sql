-- One validity interval per stay.
-- uses: stays
SELECT id, stay_no, funnel_id, status_id, first_at AS valid_from, next_at AS valid_to,
       next_at IS NULL AS is_current, n_states
FROM stays
