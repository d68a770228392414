-- Feed lines with the usual missing-value tokens as NULL in every text column.
WITH t(tok) AS (VALUES (''), ('#N/A'), ('#N/A N/A'), ('#NA'), ('-1.#IND'), ('-1.#QNAN'), ('-NaN'), ('-nan'),
                       ('1.#IND'), ('1.#QNAN'), ('<NA>'), ('N/A'), ('NA'), ('NULL'), ('NaN'), ('None'), ('n/a'),
                       ('nan'), ('null'))
SELECT row_ord, feed_date,
       CASE WHEN article_no IN (SELECT tok FROM t) THEN NULL ELSE article_no END AS article_no,
       CASE WHEN name IN (SELECT tok FROM t) THEN NULL ELSE name END AS name,
       CASE WHEN category IN (SELECT tok FROM t) THEN NULL ELSE category END AS category,
       CASE WHEN short_description IN (SELECT tok FROM t) THEN NULL ELSE short_description END AS short_description,
       CASE WHEN price IN (SELECT tok FROM t) THEN NULL ELSE price END AS price,
       CASE WHEN colors IN (SELECT tok FROM t) THEN NULL ELSE colors END AS colors,
       CASE WHEN url_path IN (SELECT tok FROM t) THEN NULL ELSE url_path END AS url_path
FROM products
