-- Each day's lines in row_ord order cut into batches of 250.
SELECT row_ord, feed_date, CAST((day_pos // 250) AS BIGINT) AS batch_no, CAST(day_pos % 250 + 1 AS INTEGER) AS pos
FROM (SELECT row_ord, feed_date, row_number() OVER (PARTITION BY feed_date ORDER BY row_ord) - 1 AS day_pos
      FROM products)
