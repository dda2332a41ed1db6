-- Each stage's rank from 0 and the stages on the way to it.
-- uses: ladder
SELECT funnel_id, status_id, status_name, pos - 1 AS rn, (count(*) OVER (PARTITION BY funnel_id))::INT AS ladder_size,
       (SELECT string_agg(below.status_id, ',' ORDER BY below.pos) FROM ladder below
        WHERE below.funnel_id = ladder.funnel_id AND below.pos <= ladder.pos) AS stages_passed
FROM ladder
