"""A medallion sales warehouse on Spark that loads CRM and ERP feeds into a validated star schema."""

__version__ = "0.1.0"
