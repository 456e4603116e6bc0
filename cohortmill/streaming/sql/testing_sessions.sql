WITH marked AS (
    SELECT *, taken_at > lag(taken_at) OVER (PARTITION BY user_id ORDER BY taken_at)
                         + INTERVAL 30 MINUTE AS after_pause
    FROM battery WHERE user_id IS NOT NULL AND taken_at IS NOT NULL
),
numbered AS (
    SELECT *,
           count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY taken_at) AS session_no
    FROM marked
)
SELECT user_id, min(taken_at) AS started_at, max(taken_at) AS ended_at, count(*) AS n_rows,
       count(DISTINCT sitting_id) AS n_sittings
FROM numbered
GROUP BY user_id, session_no
