SELECT user_id, count(*) AS n_rows, count(DISTINCT sitting_id) AS n_sittings,
       min(taken_at) AS first_taken_at, max(taken_at) AS last_taken_at,
       last(b.age ORDER BY taken_at NULLS FIRST, b.age) FILTER (isfinite(b.age)) AS age,
       last(b.gender ORDER BY taken_at NULLS FIRST, b.gender)
           FILTER (b.gender IS NOT NULL) AS gender,
       last(b.education_level ORDER BY taken_at NULLS FIRST, b.education_level)
           FILTER (isfinite(b.education_level)) AS education_level,
       last(b.country ORDER BY taken_at NULLS FIRST, b.country) FILTER (b.country IS NOT NULL)
           AS country,
       greatest(count(DISTINCT b.gender), count(DISTINCT b.country),
                count(DISTINCT b.education_level) FILTER (isfinite(b.education_level))) > 1
           AS has_conflict
FROM battery b
WHERE user_id IS NOT NULL
GROUP BY user_id
