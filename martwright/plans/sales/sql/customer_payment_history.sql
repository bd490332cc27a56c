SELECT o_orderkey AS payment_id, o_custkey AS customer_id,
       row_number() OVER (PARTITION BY o_custkey ORDER BY o_orderdate NULLS FIRST, o_orderkey) AS payment_no,
       o_orderdate AS payment_date, o_totalprice AS amount
FROM orders
WHERE o_custkey IS NOT NULL
ORDER BY customer_id, payment_no
