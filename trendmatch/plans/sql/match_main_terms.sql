-- Products of the latest run with FR provider rows matched to its selected terms' scores on raw tokens.
WITH s AS {{collect_trends}},
tok AS (SELECT name, category, lower(seo_keyword) AS seo_keyword, unnest(string_split(lower(seo_keyword), ',')) AS token
        FROM catalog_snapshots WHERE run_date = (SELECT max(run_date) FROM s) AND seo_keyword IS NOT NULL)
SELECT tok.name, tok.category, tok.seo_keyword, tok.token AS matched_keyword, s.trend_score,
       strftime(s.run_date, '%Y-%m-%d') AS date
FROM tok JOIN s ON tok.token = s.keyword WHERE s.trend_score IS NOT NULL
