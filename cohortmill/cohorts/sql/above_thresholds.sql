SELECT * FROM battery WHERE age > 30 AND education_level > 6 AND raw_score > 300
