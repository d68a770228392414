WITH series AS (
  SELECT * FROM {{anchor_scaled_scores}}
  WHERE term <> (SELECT term FROM {{clean_interest_scores}} GROUP BY term ORDER BY count(DISTINCT request_id) DESC, term LIMIT 1)),
usual AS (
  SELECT a.geo, a.term, a.obs_date, a.relative_interest, median(b.relative_interest) AS usual_interest
  FROM series a JOIN series b ON a.geo = b.geo AND a.term = b.term AND a.obs_date - b.obs_date BETWEEN 1 AND 28
  GROUP BY ALL HAVING count(*) >= 7)
SELECT u.*, (SELECT count(DISTINCT row_ord) FROM {{raw_keyword_tokens}} t
             WHERE t.token = u.term AND t.run_date = (SELECT max(run_date) FROM catalog_snapshots)) AS products
FROM usual u WHERE relative_interest > 0 AND relative_interest > 2 * usual_interest - 1e-9
