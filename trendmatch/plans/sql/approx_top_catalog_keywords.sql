-- Clean terms (3+ code points) holding at least 0.5% of all such tokens over all runs, with exact counts.
WITH t AS (SELECT term FROM {{clean_keyword_tokens}} WHERE length(term) >= 3)
SELECT term, count(*) AS approx_count FROM t GROUP BY term HAVING count(*) >= 0.005 * (SELECT count(*) FROM t)
