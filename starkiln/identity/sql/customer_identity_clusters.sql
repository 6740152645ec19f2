WITH RECURSIVE links(one, other) AS (
    SELECT a.cst_id, b.cst_id
    FROM silver_customers AS a JOIN silver_customers AS b ON upper(rtrim(a.cst_key, ' ')) = upper(rtrim(b.cst_key, ' '))
    WHERE rtrim(a.cst_key, ' ') <> ''
    UNION ALL SELECT customer_id_a, customer_id_b FROM duplicate_customer_pairs
    UNION ALL SELECT customer_id_b, customer_id_a FROM duplicate_customer_pairs
),
reach(customer_id, reached) AS (
    SELECT cst_id, cst_id FROM silver_customers
    UNION
    SELECT customer_id, other FROM reach JOIN links ON one = reached
)
SELECT customer_id, min(reached) AS master_id, count(*) AS cluster_size FROM reach GROUP BY ALL
