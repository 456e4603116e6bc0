SELECT * FROM battery WHERE gender = 'f' AND country = 'US'
