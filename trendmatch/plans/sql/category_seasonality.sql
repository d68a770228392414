WITH met AS (
  SELECT s.geo, p.category, date_trunc('month', s.obs_date)::DATE AS month, p.row_ord, s.relative_interest
  FROM (SELECT DISTINCT t.row_ord, t.token, lower(c.category) AS category
        FROM {{raw_keyword_tokens}} t JOIN catalog_snapshots c USING (run_date, row_ord)
        WHERE run_date = (SELECT max(run_date) FROM catalog_snapshots)) p
  JOIN {{anchor_scaled_scores}} s ON s.term = p.token),
months AS (
  SELECT geo, category, month, count(DISTINCT row_ord) AS products, avg(relative_interest) AS avg_interest
  FROM met GROUP BY ALL)
SELECT *, avg_interest / nullif(avg(avg_interest) OVER (PARTITION BY geo, category), 0) AS season_index FROM months
