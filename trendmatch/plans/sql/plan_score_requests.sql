-- Every keyword of the latest catalog once per active market, four to a request beside the anchor, longest unscored first.
WITH anchor AS (SELECT term FROM {{clean_interest_scores}} GROUP BY term ORDER BY count(DISTINCT request_id) DESC, term LIMIT 1),
kw AS (SELECT term, count(DISTINCT row_ord) AS products FROM {{clean_keyword_tokens}}
       WHERE run_date = (SELECT max(run_date) FROM catalog_snapshots) AND length(term) >= 3
         AND term NOT IN (SELECT term FROM anchor) GROUP BY term),
seen AS (SELECT geo, term, max(obs_date) AS last_scored FROM {{clean_interest_scores}} WHERE trend_score IS NOT NULL GROUP BY ALL)
SELECT m.geo, kw.term, CAST((row_number() OVER (PARTITION BY m.geo ORDER BY last_scored NULLS FIRST, products DESC, kw.term) - 1) // 4 AS BIGINT)
       AS request_no, products, last_scored
FROM (SELECT DISTINCT geo FROM markets WHERE active) m CROSS JOIN kw LEFT JOIN seen ON seen.geo = m.geo AND seen.term = kw.term
