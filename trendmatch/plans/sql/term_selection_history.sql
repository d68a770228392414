-- Every run's search terms: distinct union of top keywords and first categories, code-point order, requests of 5.
SELECT run_date, term, CAST(term_ord AS BIGINT) AS term_ord, CAST(term_ord // 5 AS BIGINT) AS request_id
FROM (SELECT run_date, term, row_number() OVER (PARTITION BY run_date ORDER BY term) - 1 AS term_ord
      FROM (SELECT run_date, term FROM {{top_keywords}}
            UNION SELECT run_date, category_term FROM {{first_categories}}))
