SELECT o_custkey AS cust_id, sum(round(o_totalprice::DECIMAL(18, 2), 2))::DOUBLE AS total_spent
FROM orders GROUP BY o_custkey
