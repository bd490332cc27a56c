SELECT c_custkey AS customer_id, c_name AS customer_name, c_nationkey AS nation_id, n_name AS nation
FROM customer JOIN nation ON n_nationkey = c_nationkey
WHERE n_name = 'NATION_7'
ORDER BY customer_name NULLS FIRST, customer_id
