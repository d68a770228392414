-- Per article and run: what changed since its latest earlier run (representative row: smallest row_ord).
WITH rep AS (SELECT article_no, run_date, name, category, seo_keyword
             FROM (SELECT *, row_number() OVER (PARTITION BY article_no, run_date ORDER BY row_ord) AS rn
                   FROM catalog_snapshots) WHERE rn = 1),
l AS (SELECT *, lag(run_date) OVER w AS prev_run_date, lag(name) OVER w AS pn, lag(category) OVER w AS pc,
             lag(seo_keyword) OVER w AS prev_seo_keyword
      FROM rep WINDOW w AS (PARTITION BY article_no ORDER BY run_date))
SELECT article_no, run_date, prev_run_date, name IS DISTINCT FROM pn AS name_changed,
       category IS DISTINCT FROM pc AS category_changed, seo_keyword IS DISTINCT FROM prev_seo_keyword AS keyword_changed,
       seo_keyword, prev_seo_keyword
FROM l
WHERE prev_run_date IS NOT NULL
  AND (name IS DISTINCT FROM pn OR category IS DISTINCT FROM pc OR seo_keyword IS DISTINCT FROM prev_seo_keyword)
