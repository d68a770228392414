-- Clean tokens: brackets and apostrophes deleted, split on ',', Unicode-stripped, lower-cased, empties dropped.
WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)
                   ||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)
                   ||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS c),
p AS (SELECT run_date, row_ord, unnest(l) AS piece, generate_subscripts(l, 1) AS pos
      FROM (SELECT run_date, row_ord, string_split(translate(seo_keyword, '[]''', ''), ',') AS l
            FROM catalog_snapshots WHERE seo_keyword IS NOT NULL))
SELECT run_date, row_ord, CAST(pos AS INTEGER) AS pos, lower(trim(piece, (SELECT c FROM ws))) AS term
FROM p WHERE trim(piece, (SELECT c FROM ws)) <> ''
