-- uses: valid_results
SELECT sitting_id, count(DISTINCT subtest_id) AS n_core,
       n_core = (SELECT count(*) FROM subtests WHERE is_core) AS is_complete,
       min(taken_at) AS started_at, max(taken_at) AS ended_at
FROM valid_results
WHERE sitting_id IS NOT NULL AND is_core
GROUP BY sitting_id
