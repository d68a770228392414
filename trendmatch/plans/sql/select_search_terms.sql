-- The latest stored run's search terms.
SELECT * FROM {{term_selection_history}} WHERE run_date = (SELECT max(run_date) FROM catalog_snapshots)
