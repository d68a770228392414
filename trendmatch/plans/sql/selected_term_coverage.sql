-- Per run and market asked: selected terms, terms with provider rows in the window, terms with a score.
WITH sel AS (SELECT run_date, term FROM {{term_selection_history}}),
asked AS (SELECT run_date, count(*) AS selected FROM sel GROUP BY run_date),
got AS (SELECT l.run_date, l.geo, count(DISTINCT l.term) AS with_rows,
               count(DISTINCT CASE WHEN l.trend_score IS NOT NULL THEN l.term END) AS with_score
        FROM {{lookback_scores}} l JOIN sel ON l.run_date = sel.run_date AND l.term = sel.term
        GROUP BY l.run_date, l.geo)
SELECT c.run_date, c.geo, asked.selected, coalesce(got.with_rows, 0) AS with_rows,
       coalesce(got.with_score, 0) AS with_score, coalesce(got.with_score, 0) / asked.selected AS score_share
FROM (SELECT DISTINCT run_date, geo FROM provider_calls) c
JOIN asked ON c.run_date = asked.run_date
LEFT JOIN got ON c.run_date = got.run_date AND c.geo = got.geo
