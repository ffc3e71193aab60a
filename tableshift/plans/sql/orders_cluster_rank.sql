-- Position of each order in the layout by date descending, key ascending.
SELECT o_orderkey, row_number() OVER (ORDER BY o_orderdate DESC NULLS FIRST, o_orderkey ASC NULLS LAST) AS rank
FROM orders
