"""Silver and gold layer definitions: the cleaning rules and the star schema as DataFrame transformations."""
