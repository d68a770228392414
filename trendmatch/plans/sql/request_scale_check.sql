-- Per provider request: distinct terms, scored rows, highest score and whether it equals 100.
SELECT request_id, min(run_date) AS run_date, min(geo) AS geo, count(DISTINCT term) AS terms,
       count(trend_score) AS scored_rows, max(trend_score) AS max_score,
       coalesce(max(trend_score) = 100, false) AS normalised
FROM {{clean_interest_scores}} GROUP BY request_id
