-- uses: labelled_results
SELECT * REPLACE (CASE gender WHEN 'm' THEN 'Male' WHEN 'f' THEN 'Female' ELSE gender END AS gender)
FROM labelled_results
