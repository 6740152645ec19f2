SELECT raw.cid, raw.gen AS raw_gen, gen FROM cleaned_demographics
