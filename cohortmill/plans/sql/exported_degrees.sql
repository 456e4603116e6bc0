SELECT education_level, nullif(description, '') AS description FROM degrees
