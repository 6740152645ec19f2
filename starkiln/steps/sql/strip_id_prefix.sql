SELECT raw.bdate, raw.cid AS raw_cid, cid FROM cleaned_demographics
