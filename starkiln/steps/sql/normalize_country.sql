SELECT raw.cid, raw.cntry AS raw_cntry, cntry FROM cleaned_locations
