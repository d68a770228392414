-- Latest non-NULL score per (geo, term, obs_date); ties to the largest request_id.
SELECT geo, term, obs_date, trend_score, fetched_at, request_id
FROM (SELECT *, row_number() OVER (PARTITION BY geo, term, obs_date ORDER BY fetched_at DESC, request_id DESC) AS rn
      FROM {{clean_interest_scores}} WHERE trend_score IS NOT NULL)
WHERE rn = 1
