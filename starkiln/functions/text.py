"""Expressions for string keys and labels."""

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

CATEGORY_PREFIX_WIDTH = 5


def match_key(text: Column | str) -> Column:
    """Normalize a string join key to match the source systems, which ignore case and trailing spaces."""
    return F.upper(F.rtrim(text))


def match_key_sql(column: str) -> str:
    """Return the SQL equivalent of ``match_key`` for use in view definitions."""
    return f"upper(rtrim({column}))"


def category_id(product_key: Column | str) -> Column:
    """Extract the category prefix of a CRM product key in ERP format: ``AB-CD-X-1`` becomes ``AB_CD``."""
    return F.replace(
        F.substring(product_key, 1, CATEGORY_PREFIX_WIDTH), F.lit("-"), F.lit("_")
    )


def product_number(product_key: Column | str) -> Column:
    """Strip the category prefix and its separator from a product key: ``AB-CD-X-1`` becomes ``X-1``."""
    return F.substr(product_key, F.lit(CATEGORY_PREFIX_WIDTH + 2))


def strip_separators(text: Column | str, separator: str = "-") -> Column:
    """Remove every occurrence of ``separator``."""
    return F.replace(text, F.lit(separator), F.lit(""))


def strip_prefix(text: Column, prefix: str) -> Column:
    """Remove one leading ``prefix``, ignoring case."""
    has_prefix = F.upper(F.substring(text, 1, len(prefix))) == prefix.upper()
    return F.when(has_prefix, F.substr(text, F.lit(len(prefix) + 1))).otherwise(text)


def shape(text: Column | str) -> Column:
    """Return a format mask with A for uppercase, a for lowercase and 9 for digits: ``Kd-07`` becomes ``Aa-99``."""
    classes = {
        "A": string.ascii_uppercase,
        "a": string.ascii_lowercase,
        "9": string.digits,
    }
    return F.translate(
        text,
        "".join(classes.values()),
        "".join(mask * len(chars) for mask, chars in classes.items()),
    )


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none match."""
    return F.coalesce(
        *[F.when(condition, label) for label, condition in conditions.items()],
        F.lit(None).cast("string"),
    )


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels of all true conditions, or an empty string if none match."""
    return F.concat_ws(
        ",", *[F.when(condition, label) for label, condition in conditions.items()]
    )
