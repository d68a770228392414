-- Dense 0-based position of every feed line in row_ord order.
SELECT row_ord, row_number() OVER (ORDER BY row_ord) - 1 AS line_no FROM products
