SELECT s.geo, s.term, s.obs_date, avg(100.0 * s.trend_score / a.top) AS relative_interest, count(DISTINCT s.request_id) AS requests
FROM {{clean_interest_scores}} s
JOIN (SELECT request_id, geo, obs_date, max(trend_score) AS top FROM {{clean_interest_scores}}
      WHERE trend_score > 0 AND term = (SELECT term FROM {{clean_interest_scores}} GROUP BY term
                                        ORDER BY count(DISTINCT request_id) DESC, term LIMIT 1)
      GROUP BY ALL) a USING (request_id, geo, obs_date)
WHERE s.trend_score IS NOT NULL
GROUP BY ALL
