-- uses: looked_up_results
SELECT * EXCLUDE (description), description AS degree_description FROM looked_up_results
