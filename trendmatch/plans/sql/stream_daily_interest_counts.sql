-- Per (obs_date, geo): distinct rows, distinct requests and distinct rows with a score.
SELECT obs_date, geo, count(*) AS rows, count(DISTINCT request_id) AS requests, count(score) AS scored_rows
FROM (SELECT DISTINCT * FROM interest_scores) GROUP BY obs_date, geo
