-- Every keyword without interest against every scored term of the market, by the three-letter pieces that they share.
WITH scored AS (SELECT geo, term, avg(relative_interest) AS relative_interest FROM {{anchor_scaled_scores}} GROUP BY ALL),
kw AS (SELECT DISTINCT term FROM {{clean_keyword_tokens}}
       WHERE run_date = (SELECT max(run_date) FROM catalog_snapshots) AND length(term) >= 3),
missing AS (SELECT m.geo, kw.term FROM (SELECT DISTINCT geo FROM markets WHERE active) m CROSS JOIN kw
            WHERE (m.geo, kw.term) NOT IN (SELECT (geo, term) FROM scored)),
cut AS (SELECT term, list_distinct([term[i:i+2] FOR i IN range(1, length(term) - 1)]) AS pieces
        FROM (SELECT term FROM kw UNION SELECT term FROM scored)),
pairs AS (SELECT a.term, b.term AS other, len(list_intersect(a.pieces, b.pieces)) AS both_have, len(a.pieces) + len(b.pieces) AS n
          FROM cut a JOIN cut b ON a.term IN (SELECT term FROM kw) AND b.term IN (SELECT term FROM scored)),
ranked AS (SELECT s.geo, p.term, p.other, both_have / (n - both_have) AS similarity, relative_interest,
                  row_number() OVER (PARTITION BY s.geo, p.term ORDER BY both_have / (n - both_have) DESC, p.other) AS place
           FROM pairs p JOIN scored s ON s.term = p.other WHERE n > both_have AND both_have / (n - both_have) >= 0.5)
SELECT missing.geo, missing.term, other AS closest_term, similarity, relative_interest
FROM missing LEFT JOIN ranked ON ranked.geo = missing.geo AND ranked.term = missing.term AND place = 1
