-- The chances of ending won and lost, read off the matrix of moves after squaring it thirty times.
-- uses: ladder, ladder_moves
WITH RECURSIVE pairs AS (
    SELECT ladder.funnel_id, ladder.status_id AS origin, coalesce(m.status_id, ladder.status_id) AS goal,
           count(m.id) AS n
    FROM ladder
    LEFT JOIN ladder_moves m
           ON m.funnel_id = ladder.funnel_id AND old_status_id = ladder.status_id
          AND old_status_id NOT IN ('142', '143')
    GROUP BY ALL
), walks AS (
    SELECT 0 AS squarings, funnel_id, origin, goal,
           if(n = 0, 1, n / sum(n) OVER (PARTITION BY funnel_id, origin))::DOUBLE AS chance
    FROM pairs
    UNION ALL
    SELECT out.squarings + 1, out.funnel_id, out.origin, onward.goal, sum(out.chance * onward.chance)
    FROM walks out JOIN walks onward ON onward.funnel_id = out.funnel_id AND onward.origin = out.goal
    WHERE out.squarings < 30
    GROUP BY ALL
)
SELECT funnel_id, origin AS status_id,
       (SELECT sum(n) FROM pairs WHERE pairs.funnel_id = walks.funnel_id AND pairs.origin = walks.origin)::BIGINT
           AS n_moves_out,
       sum(if(goal = '142', chance, 0)) AS p_win, sum(if(goal = '143', chance, 0)) AS p_loss
FROM walks
WHERE squarings = 30
GROUP BY funnel_id, origin
