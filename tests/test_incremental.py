"""Tests that incremental merges change only the affected rows and partitions. All customer records are synthetic."""

from datetime import date, datetime

from starkiln.incremental import customers, keys, products, sales
from starkiln.plans.silver import clean_customers, build_silver_table
from starkiln.sources.extracts import LOAD_TIME, NEXT_LOAD_TIME, create_local_dataframe
from tests.support import to_multiset, feed

LATER_TIMESTAMP = datetime(2025, 3, 1)


def lines(spark, *orders):
    return feed(
        spark,
        "crm_sales_details",
        [
            (n, "P1", 1, order_date, 0, 0, amount, 1, 1)
            for n, order_date, amount in orders
        ],
    )


def make_customer_records(spark, *records):
    return feed(
        spark,
        "crm_customer_info",
        [
            (customer_id, "C", name, "L", "S", "F", create_date)
            for customer_id, name, create_date in records
        ],
    )


def test_merge_and_mart_refresh_rewrite_only_affected_partitions(spark, warehouse):
    table = sales.sales_table(warehouse)
    mart = sales.mart_table(warehouse)
    initial_df = lines(
        spark,
        ("A", 20240110, 1),
        ("B", 20240210, 2),
        ("B", 20240210, 2),
        ("C", 20240410, 3),
        (None, 0, 4),
    )
    table.replace(build_silver_table("silver_sales", initial_df, LOAD_TIME))
    sales.refresh_mart(warehouse)
    january_files = (
        table.read({"202401"}).inputFiles(),
        mart.read({"202401"}).inputFiles(),
    )

    sales.merge_orders(
        warehouse, lines(spark, ("B", 20240310, 5), (None, 20240110, 6)), NEXT_LOAD_TIME
    )
    for _ in range(2):
        sales.merge_orders(
            warehouse,
            lines(spark, ("C", 20240410, 3), (None, 20240110, 7)),
            LATER_TIMESTAMP,
        )
    sales.refresh_mart(warehouse)

    assert (
        table.read({"202401"}).inputFiles(),
        mart.read({"202401"}).inputFiles(),
    ) == january_files
    assert to_multiset(
        mart.read().selectExpr(
            "month(order_month)", "sales_amount", "sales_version > 1"
        )
    ) == to_multiset([(1, 1, False), (3, 5, True), (4, 3, False), (None, 4, False)])
    assert to_multiset(
        warehouse.by_name("quarantine", "sales_changes").select("sls_sales")
    ) == to_multiset([(6,), (7,)])


def test_fact_refresh_is_incremental_until_dimension_changes(spark, warehouse):
    def store_products(product_key):
        warehouse.store(
            "gold",
            {
                "dim_products": spark.sql(
                    f"SELECT {product_key}L AS product_key, 'P1' AS product_number"
                )
            },
        )

    def refresh_and_collect():
        sales.refresh_fact(warehouse)
        return sorted(
            fact.read()
            .selectExpr("order_number", "month(order_date)", "product_key")
            .collect()
        )

    fact = sales.fact_table(warehouse)
    initial_df = lines(spark, ("A", 20240110, 1), ("B", 20240210, 2))
    sales.sales_table(warehouse).replace(
        build_silver_table("silver_sales", initial_df, LOAD_TIME)
    )
    warehouse.store(
        "gold",
        {"dim_customers": spark.sql("SELECT 1L AS customer_key, 1L AS customer_id")},
    )
    store_products(7)
    assert refresh_and_collect() == [("A", 1, 7), ("B", 2, 7)]
    january_files = fact.read({"202401"}).inputFiles()

    sales.merge_orders(warehouse, lines(spark, ("B", 20240310, 5)), NEXT_LOAD_TIME)
    assert refresh_and_collect() == refresh_and_collect() == [("A", 1, 7), ("B", 3, 7)]
    assert (fact.read({"202401"}).inputFiles(), fact.version().number) == (
        january_files,
        2,
    )
    store_products(8)
    assert refresh_and_collect() == [("A", 1, 8), ("B", 3, 8)]


def test_mart_refresh_tracks_changes_after_full_load(spark, warehouse):
    def build_silver_sales(*orders):
        return build_silver_table("silver_sales", lines(spark, *orders), LOAD_TIME)

    def refresh_and_collect():
        sales.refresh_mart(warehouse)
        return sorted(
            sales.mart_table(warehouse)
            .read()
            .selectExpr("month(order_month)", "sales_amount")
            .collect()
        )

    warehouse.store(
        "silver",
        {"silver_sales": build_silver_sales(("A", 20240110, 1), ("B", 20240210, 2))},
    )
    assert refresh_and_collect() == [(1, 1), (2, 2)]
    sales.sales_table(warehouse).append(build_silver_sales(("C", 20240210, 10)))
    assert refresh_and_collect() == [(1, 1), (2, 12)]
    sales.merge_orders(warehouse, lines(spark, ("A", 20240310, 5)), NEXT_LOAD_TIME)
    assert refresh_and_collect() == [(2, 12), (3, 5)]


def test_customer_merge_updates_load_timestamp_only_for_changed_rows(spark, warehouse):
    old_date = date(2020, 1, 1)
    new_date = date(2021, 1, 1)
    initial_df = make_customer_records(
        spark,
        (1, "Same", old_date),
        (2, "Kept", new_date),
        (3, "Tied", old_date),
        (4, "Dated", old_date),
        (5, "Absent", old_date),
    )
    warehouse.store(
        "silver",
        {
            "silver_customers": build_silver_table(
                "silver_customers", initial_df, LOAD_TIME
            )
        },
    )
    updates = (
        (1, " Same ", old_date),
        (2, "Older", old_date),
        (3, "Fixed", old_date),
        (4, "Undated", None),
        (6, "New", None),
    )
    updates_df = make_customer_records(spark, *updates)
    customers.merge_customers(warehouse, updates_df, NEXT_LOAD_TIME)
    merged_version = customers.customer_table(warehouse).version()
    customers.merge_customers(warehouse, updates_df, LATER_TIMESTAMP)

    assert customers.customer_table(warehouse).version() == merged_version
    load_months_df = warehouse.by_name("silver", "silver_customers").selectExpr(
        "cst_firstname", "month(dwh_create_date)"
    )
    assert to_multiset(load_months_df) == to_multiset(
        [
            ("Same", 1),
            ("Kept", 1),
            ("Fixed", 2),
            ("Dated", 1),
            ("Absent", 1),
            ("New", 2),
        ]
    )


def test_reassigned_version_updates_validity_ranges_of_both_products(spark, warehouse):
    def make_product_versions(*rows):
        return feed(
            spark,
            "crm_product_info",
            [
                (n, key, "N", 1, "M", datetime(year, 1, 1), None)
                for n, key, year in rows
            ],
        )

    table = products.history_table(warehouse)
    table.replace(
        products.build_history_rows(
            make_product_versions(
                (1, "AA-BB-X", 2020), (2, "AA-BB-X", 2022), (3, None, 2020)
            )
        )
    )
    products.merge_versions(
        warehouse,
        make_product_versions((2, None, 2023), (None, "AA-BB-X", 2024)),
        "march",
    )
    assert to_multiset(table.read().select("prd_id", "prd_end_dt")) == to_multiset(
        [(1, None), (2, None), (3, date(2022, 12, 31))]
    )
    quarantined_df = warehouse.by_name("quarantine", "product_changes")
    assert to_multiset(quarantined_df.select("prd_id", "delivery")) == to_multiset(
        [(None, "march")]
    )


def test_surrogate_keys_are_never_reused(spark, warehouse):
    dimension_df = create_local_dataframe(
        spark, [(1, 5), (2, 9), (3, 9)], "customer_key bigint, customer_id bigint"
    )
    keys.initialize_key_map(warehouse, dimension_df)
    for customer_ids in ([7, 2, 2, None, 5], [7, 2], [1]):
        keys.extend_key_map(
            warehouse,
            make_customer_records(
                spark, *[(customer_id, "N", None) for customer_id in customer_ids]
            ),
        )
    assert to_multiset(keys.key_map_table(warehouse).read()) == to_multiset(
        [(5, 1), (9, 2), (2, 4), (7, 5), (1, 6)]
    )


def test_placeholder_keys_are_stable_across_inserts_and_resolution(spark, warehouse):
    known_customers_df = clean_customers(
        make_customer_records(spark, (1, "Known", None))
    )
    for customer_ids in ([1, 8, 8, 9, None], [9, 3]):
        keys.add_placeholders(
            warehouse,
            create_local_dataframe(spark, zip(customer_ids), "customer_id bigint"),
            known_customers_df,
        )
        keys.resolve_placeholders(
            warehouse,
            clean_customers(
                make_customer_records(spark, (9, "Late", None), (4, "No buyer", None))
            ),
        )
    assert to_multiset(
        keys.placeholder_table(warehouse).read().drop("last_name", "create_date")
    ) == to_multiset(
        [
            (8, -1, False, None, "n/a"),
            (9, -2, True, "Late", "Single"),
            (3, -3, False, None, "n/a"),
        ]
    )
