WITH earliest AS (
    SELECT *
    FROM battery
    WHERE user_id IS NOT NULL AND taken_at IS NOT NULL AND country = 'US' AND raw_score > 300
      AND isfinite(age) AND age > 30 AND isfinite(education_level) AND education_level > 6
    QUALIFY row_number() OVER (
        PARTITION BY user_id, gender ORDER BY taken_at, age, education_level
    ) = 1
),
cases AS (SELECT * FROM earliest WHERE gender = 'f'),
controls AS (SELECT * FROM earliest ANTI JOIN cases USING (user_id) WHERE gender = 'm')
SELECT a.user_id AS case_id, a.education_level, a.age AS case_age,
       b.user_id AS control_id, b.age AS control_age
FROM cases a LEFT JOIN controls b ON a.education_level = b.education_level
QUALIFY row_number() OVER (
    PARTITION BY a.user_id
    ORDER BY abs(a.age - b.age), abs(epoch_us(a.taken_at) - epoch_us(b.taken_at)), b.user_id
) = 1
