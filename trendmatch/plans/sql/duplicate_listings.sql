-- Articles on two or more feed lines and how their copies differ.
WITH f AS {{load_catalog_feed}}
SELECT article_no, count(*) AS lines, count(DISTINCT short_description) AS distinct_descriptions,
       count(DISTINCT price) AS distinct_prices, min(row_ord) AS first_row_ord, max(row_ord) AS last_row_ord,
       min(feed_date) AS first_feed_date, max(feed_date) AS last_feed_date
FROM f GROUP BY article_no HAVING count(*) >= 2
