-- The number and length of stays in each stage.
-- uses: stays
WITH lengths AS (
    SELECT funnel_id, status_id, date_diff('second', first_at, next_at) AS length FROM stays
), ranked AS (
    SELECT *, 100 * count(length) OVER (stage ORDER BY length) // nullif(count(length) OVER stage, 0) AS percent_reached
    FROM lengths
    WINDOW stage AS (PARTITION BY funnel_id, status_id)
)
SELECT funnel_id, status_id, count(length) AS n_finished, count(*) - count(length) AS n_unfinished,
       avg(length) AS mean_seconds, min(length) FILTER (percent_reached >= 50) AS p50_seconds,
       min(length) FILTER (percent_reached >= 90) AS p90_seconds
FROM ranked
GROUP BY ALL
