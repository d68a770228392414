-- Terms added to or dropped from the selection between consecutive stored runs.
WITH h AS {{term_selection_history}},
r AS (SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS prev FROM (SELECT DISTINCT run_date FROM catalog_snapshots))
SELECT h.run_date, h.term, 'added' AS change FROM h JOIN r ON h.run_date = r.run_date
WHERE NOT EXISTS (SELECT 1 FROM h h2 WHERE h2.run_date = r.prev AND h2.term = h.term)
UNION ALL
SELECT r.run_date, h.term, 'dropped' AS change FROM r JOIN h ON h.run_date = r.prev
WHERE NOT EXISTS (SELECT 1 FROM h h2 WHERE h2.run_date = r.run_date AND h2.term = h.term)
