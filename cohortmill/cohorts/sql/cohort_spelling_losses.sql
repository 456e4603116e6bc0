-- uses: above_thresholds, cohort
WITH evened AS (
    SELECT *, ' ' || chr(9) || chr(160) || chr(12288) AS padding,
           translate(lower(trim(gender, padding)), 'ｆｅｍａｌ', 'femal') AS meant_gender,
           translate(lower(trim(country, padding)), 'ｕｓａ', 'usa') AS meant_country,
           EXISTS (SELECT 1 FROM cohort c WHERE c.user_id = a.user_id) AS is_member
    FROM above_thresholds a
)
SELECT gender, country, count(*) AS n_rows, count(DISTINCT user_id) AS n_participants,
       count(DISTINCT user_id) FILTER (NOT is_member) AS n_lost_participants
FROM evened
WHERE meant_gender IN ('f', 'female') AND meant_country IN ('us', 'usa')
  AND (gender <> 'f' OR country <> 'US')
GROUP BY gender, country
