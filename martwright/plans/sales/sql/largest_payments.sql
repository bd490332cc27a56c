SELECT row_number() OVER (ORDER BY o_totalprice DESC, o_orderkey)::INTEGER AS rank_no,
       o_orderkey AS payment_id, c_custkey AS customer_id, c_name AS customer_name, o_totalprice AS amount,
       o_orderdate AS payment_date
FROM orders JOIN customer ON c_custkey = o_custkey
WHERE o_totalprice > 2
QUALIFY rank_no <= 10
