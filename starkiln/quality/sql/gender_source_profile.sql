SELECT DISTINCT cst_gndr, gen, new_gen FROM resolve_gender ORDER BY ALL NULLS FIRST
