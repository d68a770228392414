-- Scores of the selected terms of the latest run with FR provider rows, for the run day and the day before.
WITH r AS (SELECT max(run_date) AS d FROM catalog_snapshots
           WHERE run_date IN (SELECT run_date FROM interest_scores WHERE geo = 'FR')),
sel AS (SELECT term FROM {{term_selection_history}} WHERE run_date = (SELECT d FROM r)),
rows AS (SELECT lower(term) AS term, obs_date, score, fetched_at, request_id FROM interest_scores
         WHERE run_date = (SELECT d FROM r) AND geo = 'FR'
           AND obs_date BETWEEN (SELECT d FROM r) - INTERVAL 1 DAY AND (SELECT d FROM r)),
best AS (SELECT *, row_number() OVER (PARTITION BY term, obs_date ORDER BY fetched_at DESC, request_id DESC) AS rn
         FROM rows WHERE term IN (SELECT term FROM sel))
SELECT (SELECT d FROM r) AS run_date, 'FR' AS geo, obs_date AS date, term AS keyword, CAST(score AS BIGINT) AS trend_score
FROM best WHERE rn = 1
