-- uses: attempts
SELECT subtest_id, count(*) AS n_pairs, avg(a.score) AS mean_first, avg(b.score) AS mean_second,
       avg((epoch_us(b.attempted_at) - epoch_us(a.attempted_at)) / 86400e6) AS mean_gap_days,
       CASE WHEN min(a.score) < max(a.score) AND min(b.score) < max(b.score)
            THEN corr(a.score, b.score) END AS reliability
FROM attempts a JOIN attempts b USING (user_id, subtest_id)
WHERE a.attempt_no = 1 AND b.attempt_no = 2
GROUP BY subtest_id
