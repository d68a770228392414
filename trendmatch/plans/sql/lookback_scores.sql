-- Clean rows observed on the run date or the day before.
SELECT * FROM {{clean_interest_scores}} WHERE obs_date BETWEEN run_date - INTERVAL 1 DAY AND run_date
