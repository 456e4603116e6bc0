SELECT r.cohort_name, b.*
FROM battery b
JOIN cohort_rules r
  ON (r.gender IS NULL OR b.gender = r.gender)
 AND (r.country IS NULL OR b.country = r.country)
 AND (r.age_above IS NULL OR b.age > r.age_above)
 AND (r.education_above IS NULL OR b.education_level > r.education_above)
 AND (r.score_above IS NULL OR b.raw_score > r.score_above)
