SELECT raw.cid, raw.bdate AS raw_bdate, bdate FROM cleaned_demographics
