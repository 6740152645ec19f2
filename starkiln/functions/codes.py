"""Mappings from source system codes to warehouse labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "n/a"

# Source system code (trimmed, uppercase) -> warehouse label.
MARITAL_STATUSES = {"S": "Single", "M": "Married"}
CRM_GENDERS = {"F": "Female", "M": "Male"}
ERP_GENDERS = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
PRODUCT_LINES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
COUNTRIES = {"DE": "Germany", "US": "United States", "USA": "United States"}


def decode(code: Column | str, labels: Mapping[str, str]) -> Column:
    """Map a code to its label, ignoring case and surrounding spaces. Null and unmapped codes become ``n/a``."""
    return F.coalesce(_map_code_to_label(code, labels), F.lit(UNKNOWN))


def normalize_country(country: Column | str) -> Column:
    """Map country codes to names. Unmapped values are trimmed, and blank or null values become ``n/a``."""
    return F.coalesce(
        _map_code_to_label(country, {**COUNTRIES, "": UNKNOWN}),
        F.trim(country),
        F.lit(UNKNOWN),
    )


def _map_code_to_label(code: Column | str, labels: Mapping[str, str]) -> Column:
    label_map = F.create_map(
        *[F.lit(text) for entry in labels.items() for text in entry]
    )
    return F.try_element_at(label_map, F.upper(F.trim(code)))
