SELECT *
FROM battery JOIN subtests USING (subtest_id)
WHERE raw_score BETWEEN min_score AND max_score
