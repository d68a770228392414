-- Raw tokens: lower-cased cell split on ',', nothing else.
SELECT run_date, row_ord, CAST(pos AS INTEGER) AS pos, token
FROM (SELECT run_date, row_ord, unnest(l) AS token, generate_subscripts(l, 1) AS pos
      FROM (SELECT run_date, row_ord, string_split(lower(seo_keyword), ',') AS l
            FROM catalog_snapshots WHERE seo_keyword IS NOT NULL))
