-- Per run, the first five distinct lower-cased categories (3+ code points) in catalog order.
SELECT run_date, CAST(rank AS INTEGER) AS rank, category_term, first_row_ord
FROM (SELECT *, row_number() OVER (PARTITION BY run_date ORDER BY first_row_ord, category_term) AS rank
      FROM (SELECT run_date, lower(category) AS category_term, min(row_ord) AS first_row_ord
            FROM catalog_snapshots WHERE category IS NOT NULL GROUP BY run_date, lower(category))
      WHERE length(category_term) >= 3)
WHERE rank <= 5
