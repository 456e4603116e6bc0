-- uses: valid_results
WITH moments AS (
    SELECT subtest_id, TRY_CAST(trunc(education_level) AS INT) AS code, gender,
           count(*) AS n, avg(raw_score) AS mean, var_samp(raw_score) AS v
    FROM valid_results GROUP BY ALL HAVING n >= 2
)
SELECT f.subtest_id, f.code AS education_level, f.n AS n_f, m.n AS n_m,
       f.mean AS mean_f, m.mean AS mean_m,
       (f.mean - m.mean) / nullif(sqrt(f.v / f.n + m.v / m.n), 0) AS welch_t,
       (f.mean - m.mean) / nullif(sqrt(((f.n - 1) * f.v + (m.n - 1) * m.v) / (f.n + m.n - 2)), 0)
           AS cohen_d
FROM moments f JOIN moments m ON f.subtest_id = m.subtest_id AND f.code IS NOT DISTINCT FROM m.code
WHERE f.gender = 'f' AND m.gender = 'm'
