SELECT run_date, geo, count(*) AS terms,
       CASE WHEN max(x) > min(x) AND max(y) - min(y) >= 1e-9 THEN corr(x, y) END AS correlation
FROM (SELECT run_date, token AS term, count(DISTINCT row_ord) AS x FROM {{raw_keyword_tokens}} GROUP BY ALL)
JOIN (SELECT obs_date AS run_date, geo, term, relative_interest AS y FROM {{anchor_scaled_scores}}) USING (run_date, term)
GROUP BY ALL
