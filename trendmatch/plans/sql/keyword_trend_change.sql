-- Day-over-day change of each term within each request.
SELECT request_id, term, obs_date, run_date, geo, trend_score, prev_score, trend_score - prev_score AS change
FROM (SELECT *, lag(trend_score) OVER (PARTITION BY request_id, term ORDER BY obs_date) AS prev_score
      FROM {{clean_interest_scores}})
