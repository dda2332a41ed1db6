-- Seconds that leave a lead open and are followed by more than seven days without a change.
SELECT id, updated_at_dt AS idle_since, updated_at_dt + INTERVAL 7 DAYS AS alert_at,
       lead(updated_at_dt) OVER (PARTITION BY id ORDER BY updated_at_dt) AS resumed_at
FROM lead_changes
GROUP BY id, updated_at_dt
QUALIFY NOT bool_or(status_id IN ('142', '143')) AND coalesce(resumed_at, max(updated_at_dt) OVER ()) > alert_at
