WITH lags AS (
    SELECT *, (epoch_us(received_at) - epoch_us(taken_at)) / 1e6 AS lag,
           taken_at::DATE + INTERVAL 6 HOUR AS same_day_run
    FROM battery WHERE taken_at IS NOT NULL AND received_at IS NOT NULL
)
SELECT taken_at::DATE AS taken_on, count(*) AS n_rows, count(*) FILTER (lag < 0) AS n_negative,
       count(*) FILTER (received_at > CASE WHEN same_day_run > taken_at THEN same_day_run
                                           ELSE same_day_run + INTERVAL 1 DAY END) AS n_missed_run,
       quantile_cont(lag, 0.5) AS median_lag, quantile_cont(lag, 0.95) AS p95_lag,
       max(lag) AS max_lag
FROM lags
GROUP BY ALL
