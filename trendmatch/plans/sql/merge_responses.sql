-- Per (run_date, geo): its days times its terms, each cell the latest delivered score (NULL for gaps).
WITH c AS {{clean_interest_scores}},
best AS (SELECT run_date, geo, obs_date, term, trend_score
         FROM (SELECT *, row_number() OVER (PARTITION BY run_date, geo, obs_date, term
                                            ORDER BY fetched_at DESC, request_id DESC) AS rn FROM c) WHERE rn = 1),
d AS (SELECT DISTINCT run_date, geo, obs_date FROM c),
t AS (SELECT DISTINCT run_date, geo, term FROM c)
SELECT d.run_date, d.geo, d.obs_date, t.term, best.trend_score
FROM d JOIN t ON d.run_date = t.run_date AND d.geo = t.geo
LEFT JOIN best ON best.run_date = d.run_date AND best.geo = d.geo AND best.obs_date = d.obs_date AND best.term = t.term
