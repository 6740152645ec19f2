SELECT * FROM silver_sales ANTI JOIN delivered_orders USING (sls_ord_num)
UNION ALL
SELECT * FROM delivered_orders
