SELECT raw.cntry, raw.cid AS raw_cid, cid FROM cleaned_locations
