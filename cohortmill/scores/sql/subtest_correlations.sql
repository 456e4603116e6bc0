-- uses: sitting_scores
WITH ranked AS (
    SELECT a.subtest_id AS subtest_a, b.subtest_id AS subtest_b, a.score AS x, b.score AS y,
           rank() OVER (pair ORDER BY a.score) + count(*) OVER (pair ORDER BY a.score) AS rank_x,
           rank() OVER (pair ORDER BY b.score) + count(*) OVER (pair ORDER BY b.score) AS rank_y
    FROM sitting_scores a
    JOIN sitting_scores b ON a.sitting_id = b.sitting_id AND a.subtest_id < b.subtest_id
    WINDOW pair AS (PARTITION BY a.subtest_id, b.subtest_id)
)
SELECT subtest_a, subtest_b, count(*) AS n_sittings,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(rank_x, rank_y) END AS spearman
FROM ranked
GROUP BY subtest_a, subtest_b
