-- uses: cohort
WITH stays AS (
    SELECT TRY_CAST(trunc(c.education_level) AS INT) AS code, user_id,
           coalesce((received_at + INTERVAL 18 HOUR)::DATE, DATE '-infinity') AS joins_on,
           (SELECT (min(requested_at) + INTERVAL 18 HOUR)::DATE
            FROM withdrawals w WHERE w.user_id = c.user_id) AS leaves_on
    FROM cohort c
),
refreshes AS (SELECT joins_on AS refresh_on FROM stays UNION SELECT leaves_on FROM stays),
states AS (
    SELECT *, joins_on <= refresh_on AND coalesce(refresh_on < leaves_on, true) AS is_in,
           joins_on < refresh_on AND coalesce(refresh_on <= leaves_on, true) AS was_in
    FROM stays JOIN refreshes ON joins_on <= refresh_on
)
SELECT code AS education_level, nullif(states.refresh_on, DATE '-infinity') AS refresh_on,
       count(*) FILTER (is_in AND NOT was_in) AS rows_added,
       count(*) FILTER (was_in AND NOT is_in) AS rows_withdrawn,
       count(*) FILTER (is_in) AS n_rows, count(DISTINCT user_id) FILTER (is_in) AS n_participants,
       count(*) FILTER (is_in)
           * (SELECT greatest(count(*), 1) FROM degrees d WHERE d.education_level = code)
           AS n_decoded_rows
FROM states GROUP BY code, states.refresh_on HAVING rows_added + rows_withdrawn > 0
