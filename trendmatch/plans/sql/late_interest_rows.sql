-- Per (run_date, geo): rows fetched after the run day ended.
SELECT run_date, geo, count(*) AS rows,
       count(*) FILTER (WHERE fetched_at >= CAST(run_date + INTERVAL 1 DAY AS TIMESTAMP)) AS late_rows,
       count(DISTINCT request_id) FILTER (WHERE fetched_at >= CAST(run_date + INTERVAL 1 DAY AS TIMESTAMP)) AS late_requests,
       CAST(coalesce(max(date_diff('day', run_date, CAST(fetched_at AS DATE)))
                     FILTER (WHERE fetched_at >= CAST(run_date + INTERVAL 1 DAY AS TIMESTAMP)), 0) AS INTEGER) AS max_delay_days
FROM {{clean_interest_scores}} GROUP BY run_date, geo
