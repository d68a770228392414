-- Market-term-days with two or more distinct delivered scores.
SELECT geo, term, obs_date, count(DISTINCT request_id) AS requests, min(trend_score) AS min_score,
       max(trend_score) AS max_score, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM {{clean_interest_scores}} WHERE trend_score IS NOT NULL
GROUP BY geo, term, obs_date HAVING count(DISTINCT trend_score) >= 2
