-- uses: cohort_members
WITH people AS (
    SELECT cohort_name, coalesce(list(DISTINCT user_id) FILTER (user_id IS NOT NULL), []) AS ids
    FROM cohort_rules LEFT JOIN cohort_members USING (cohort_name)
    GROUP BY ALL
)
SELECT a.cohort_name AS cohort_a, b.cohort_name AS cohort_b, len(a.ids) AS n_a, len(b.ids) AS n_b,
       n_a + n_b - list_unique(a.ids || b.ids)::BIGINT AS n_both,
       n_both / nullif(n_a + n_b - n_both, 0) AS jaccard
FROM people a JOIN people b ON a.cohort_name < b.cohort_name
