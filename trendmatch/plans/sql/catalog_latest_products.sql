-- Per article, its line with the latest feed_date, ties to the largest row_ord.
SELECT row_ord, feed_date, article_no, name, category, short_description, price, colors, url_path
FROM (SELECT *, row_number() OVER (PARTITION BY article_no ORDER BY feed_date DESC, row_ord DESC) AS rn
      FROM {{load_catalog_feed}})
WHERE rn = 1
