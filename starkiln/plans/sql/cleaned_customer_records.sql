SELECT * REPLACE (
        trim(cst_firstname, ' ') AS cst_firstname,
        trim(cst_lastname, ' ') AS cst_lastname,
        CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END
            AS cst_marital_status,
        CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr
    ),
    raw
FROM crm_customer_info AS raw
