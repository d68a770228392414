-- Distinct provider rows, lower-case terms, BIGINT scores, partial flag dropped.
SELECT request_id, run_date, geo, lower(term) AS term, obs_date, CAST(score AS BIGINT) AS trend_score, fetched_at
FROM (SELECT DISTINCT * FROM interest_scores)
