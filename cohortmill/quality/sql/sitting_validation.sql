WITH judged AS (
    SELECT *, coalesce(raw_score BETWEEN min_score AND max_score, false) AS is_valid
    FROM battery LEFT JOIN subtests USING (subtest_id)
    WHERE sitting_id IS NOT NULL
),
core AS (SELECT count(*) AS n_core FROM subtests WHERE is_core)
SELECT sitting_id, count(*) AS n_rows, count(*) FILTER (is_core IS NULL) AS n_unknown_subtest,
       count(*) FILTER (is_core IS NOT NULL AND NOT is_valid) AS n_bad_score,
       n_core - count(DISTINCT subtest_id) FILTER (is_core AND is_valid) AS n_missing_core,
       n_unknown_subtest + n_bad_score + n_missing_core = 0 AS usable
FROM judged, core
GROUP BY sitting_id, n_core
