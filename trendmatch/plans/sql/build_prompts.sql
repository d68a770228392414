-- One prompt body per batch: "pos: description" lines joined by line feeds, missing descriptions as nan.
WITH t(tok) AS (VALUES (''), ('#N/A'), ('#N/A N/A'), ('#NA'), ('-1.#IND'), ('-1.#QNAN'), ('-NaN'), ('-nan'),
                       ('1.#IND'), ('1.#QNAN'), ('<NA>'), ('N/A'), ('NA'), ('NULL'), ('NaN'), ('None'), ('n/a'),
                       ('nan'), ('null')),
b AS (SELECT row_ord, feed_date,
             CASE WHEN short_description IN (SELECT tok FROM t) THEN NULL ELSE short_description END AS d,
             row_number() OVER (PARTITION BY feed_date ORDER BY row_ord) - 1 AS day_pos
      FROM products)
SELECT feed_date, CAST(day_pos // 250 AS BIGINT) AS batch_no, min(row_ord) AS first_row_ord,
       CAST(count(*) AS INTEGER) AS n,
       string_agg(CAST(day_pos % 250 + 1 AS VARCHAR) || ': ' || coalesce(d, 'nan'), chr(10) ORDER BY day_pos) AS input_text
FROM b GROUP BY feed_date, day_pos // 250
