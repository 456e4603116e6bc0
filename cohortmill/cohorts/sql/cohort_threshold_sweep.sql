SELECT age_above::INT AS age_above, education_above::INT AS education_above,
       score_above::INT AS score_above, count(b.gender) AS n_rows,
       count(DISTINCT user_id) AS n_participants
FROM range(20, 71, 5) a(age_above)
JOIN range(0, 9) e(education_above) ON true
JOIN range(100, 501, 50) s(score_above) ON true
LEFT JOIN (SELECT * FROM battery WHERE gender = 'f' AND country = 'US') b
       ON age > age_above AND education_level > education_above AND raw_score > score_above
GROUP BY ALL
