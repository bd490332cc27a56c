SELECT row_number() OVER (ORDER BY size, name_1, name_2, partkey_1, partkey_2)::INTEGER AS rank_no, *
FROM (
    SELECT a.p_size AS size, a.p_name AS name_1, b.p_name AS name_2, a.p_partkey AS partkey_1,
           b.p_partkey AS partkey_2
    FROM part a JOIN part b ON a.p_size = b.p_size AND a.p_name <> b.p_name
    ORDER BY ALL
    LIMIT 10
)
