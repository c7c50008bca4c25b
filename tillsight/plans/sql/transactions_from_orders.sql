SELECT
    l_orderkey::VARCHAR AS invoice_no,
    l_partkey::VARCHAR AS stock_code,
    p_name AS description,
    try_cast(trunc(l_quantity) AS INTEGER) AS quantity,
    o_orderdate AS invoice_date,
    CASE
        WHEN isfinite(l_quantity) AND isfinite(l_extendedprice) AND l_quantity <> 0
        THEN l_extendedprice / l_quantity
    END AS unit_price,
    o_custkey::VARCHAR AS customer_id,
    n_name AS country
FROM lineitem
JOIN orders ON l_orderkey = o_orderkey
LEFT JOIN part ON l_partkey = p_partkey
LEFT JOIN customer ON o_custkey = c_custkey
LEFT JOIN nation ON c_nationkey = n_nationkey
