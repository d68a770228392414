-- Per (geo, term): rows, scored rows, score range and mean, distinct observed days.
SELECT geo, term, count(*) AS rows, count(trend_score) AS scored_rows, min(trend_score) AS min_score,
       max(trend_score) AS max_score, avg(trend_score) AS avg_score, count(DISTINCT obs_date) AS days
FROM {{clean_interest_scores}} GROUP BY geo, term
