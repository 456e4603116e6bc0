SELECT * REPLACE (nullif(gender, '') AS gender, nullif(country, '') AS country,
                  nullif(remark, '') AS remark)
FROM battery
