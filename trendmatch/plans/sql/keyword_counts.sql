-- Per run and clean term of 3+ code points: occurrences and the first (row_ord, pos).
SELECT run_date, term, count(*) AS n, arg_min(row_ord, struct_pack(r := row_ord, p := pos)) AS first_row_ord,
       arg_min(pos, struct_pack(r := row_ord, p := pos)) AS first_pos
FROM {{clean_keyword_tokens}} WHERE length(term) >= 3
GROUP BY run_date, term
