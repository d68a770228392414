-- Per run, the 20 most frequent clean terms, ties to the first seen.
SELECT run_date, CAST(rank AS INTEGER) AS rank, term, n
FROM (SELECT *, row_number() OVER (PARTITION BY run_date ORDER BY n DESC, first_row_ord, first_pos) AS rank
      FROM {{keyword_counts}})
WHERE rank <= 20
