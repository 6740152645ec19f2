SELECT cst_id, cst_gndr, gen, if(cst_gndr = 'n/a' AND gen IS NOT NULL, gen, cst_gndr) AS new_gen FROM join_demographics
