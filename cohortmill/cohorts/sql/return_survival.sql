WITH sittings AS (
    SELECT user_id, min(taken_at) AS started, max(max(taken_at)) OVER () AS data_end,
           min((floor(age / 10) * 10)) FILTER (age BETWEEN 0 AND 120)::INT AS age_decade,
           lead(started) OVER own AS came_back
    FROM battery
    WHERE user_id IS NOT NULL AND sitting_id IS NOT NULL AND taken_at IS NOT NULL
    GROUP BY user_id, sitting_id
    WINDOW own AS (PARTITION BY user_id ORDER BY started, sitting_id)
    QUALIFY row_number() OVER own = 1
),
days AS (
    SELECT age_decade, (coalesce(came_back, data_end)::DATE - started::DATE)::INT AS days,
           (sum(count(*)) OVER (PARTITION BY age_decade ORDER BY days DESC))::BIGINT AS at_risk,
           count(came_back) AS returned, count(*) - count(came_back) AS censored
    FROM sittings GROUP BY age_decade, days
)
SELECT *, product(1 - returned / at_risk) OVER so_far AS still_away,
       CASE WHEN returned < at_risk
            THEN still_away * sqrt(sum(returned / at_risk / (at_risk - returned)) OVER so_far)
       END AS std_error
FROM days
WINDOW so_far AS (PARTITION BY age_decade ORDER BY days)
