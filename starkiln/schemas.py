"""Explicit schemas for the warehouse tables. No schema is inferred and every column is nullable."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MAX_TEXT_WIDTH = 50
LOAD_TIMESTAMP_COLUMN = "dwh_create_date"

_TEXT = StringType()
_INT = IntegerType()
_BIGINT = LongType()
_DATE = DateType()
_TIMESTAMP = TimestampNTZType()


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _with_load_timestamp(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField(LOAD_TIMESTAMP_COLUMN, _TIMESTAMP)])


# The six feeds in load order: CRM, then ERP.
BRONZE = {
    "crm_customer_info": _table(
        cst_id=_BIGINT,
        cst_key=_TEXT,
        cst_firstname=_TEXT,
        cst_lastname=_TEXT,
        cst_marital_status=_TEXT,
        cst_gndr=_TEXT,
        cst_create_date=_DATE,
    ),
    "crm_product_info": _table(
        prd_id=_BIGINT,
        prd_key=_TEXT,
        prd_nm=_TEXT,
        prd_cost=_INT,
        prd_line=_TEXT,
        prd_start_dt=_TIMESTAMP,
        prd_end_dt=_TIMESTAMP,
    ),
    "crm_sales_details": _table(
        sls_ord_num=_TEXT,
        sls_prd_key=_TEXT,
        sls_cust_id=_BIGINT,
        sls_order_dt=_INT,
        sls_ship_dt=_INT,
        sls_due_dt=_INT,
        sls_sales=_INT,
        sls_quantity=_INT,
        sls_price=_INT,
    ),
    "erp_customer_location": _table(cid=_TEXT, cntry=_TEXT),
    "erp_customer_data": _table(cid=_TEXT, bdate=_DATE, gen=_TEXT),
    "erp_product_categories": _table(
        id=_TEXT, cat=_TEXT, subcat=_TEXT, maintenance=_TEXT
    ),
}

# The string columns of each feed that are used as join or grouping keys.
TEXT_KEYS = {
    "crm_customer_info": ["cst_key"],
    "crm_product_info": ["prd_key"],
    "crm_sales_details": ["sls_ord_num", "sls_prd_key"],
    "erp_customer_location": ["cid"],
    "erp_customer_data": ["cid"],
    "erp_product_categories": ["id"],
}

SILVER = {
    "silver_customers": _with_load_timestamp(BRONZE["crm_customer_info"]),
    "silver_products": _with_load_timestamp(
        _table(
            prd_id=_BIGINT,
            cat_id=_TEXT,
            prd_key=_TEXT,
            prd_nm=_TEXT,
            prd_cost=_INT,
            prd_line=_TEXT,
            prd_start_dt=_DATE,
            prd_end_dt=_DATE,
        )
    ),
    "silver_sales": _with_load_timestamp(
        _table(
            sls_ord_num=_TEXT,
            sls_prd_key=_TEXT,
            sls_cust_id=_BIGINT,
            sls_order_dt=_DATE,
            sls_ship_dt=_DATE,
            sls_due_dt=_DATE,
            sls_sales=_BIGINT,
            sls_quantity=_INT,
            sls_price=_BIGINT,
        )
    ),
    "silver_locations": _with_load_timestamp(BRONZE["erp_customer_location"]),
    "silver_demographics": _with_load_timestamp(BRONZE["erp_customer_data"]),
    "silver_categories": _with_load_timestamp(BRONZE["erp_product_categories"]),
}

REJECTS = _table(
    file_name=_TEXT,
    raw_line=_TEXT,
    reason=_TEXT,
    column_name=_TEXT,
    file_refused=BooleanType(),
)

# Incremental batches for the three CRM feeds.
DELIVERIES = {
    "crm_customer_next": BRONZE["crm_customer_info"],
    "crm_product_changes": BRONZE["crm_product_info"],
    "crm_sales_changes": BRONZE["crm_sales_details"],
}

# An archive of CSV files, one row per line of text.
LINE_ARCHIVE = _table(feed=_TEXT, file_name=_TEXT, line_no=_BIGINT, raw_line=_TEXT)
