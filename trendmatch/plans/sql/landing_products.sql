-- The ten products of highest BM25 relevance for every searched term, every product scored.
WITH docs AS (SELECT article_no, regexp_extract_all(lower(concat_ws(' ', name, category, short_description)), '[\p{L}\p{M}\p{N}]+') AS ws
              FROM {{catalog_latest_products}}),
size AS (SELECT count(*) AS n, avg(len(ws)) AS m FROM docs),
tf AS (SELECT article_no, len(ws) AS l, word, count(*) AS f FROM (SELECT article_no, ws, unnest(ws) AS word FROM docs) GROUP BY ALL),
df AS (SELECT word, count(*) AS n FROM tf GROUP BY word),
asked AS (SELECT term, unnest(list_distinct(regexp_extract_all(term, '[\p{L}\p{M}\p{N}]+'))) AS word
          FROM (SELECT DISTINCT term FROM {{clean_interest_scores}})),
scored AS (SELECT term, article_no,
                  round(sum(ln(1 + (size.n - df.n + 0.5) / (df.n + 0.5)) * f / (f + 1.2 * (0.25 + 0.75 * l / size.m))), 6) AS relevance
           FROM asked JOIN tf USING (word) JOIN df USING (word) CROSS JOIN size GROUP BY ALL)
SELECT term, CAST(row_number() OVER (PARTITION BY term ORDER BY relevance DESC, article_no) AS INTEGER) AS rank, article_no, relevance
FROM scored QUALIFY rank <= 10
