"""End-to-end load tests from CSV files. All customer records and malformed lines are synthetic."""

import json
from datetime import date, datetime
from functools import partial

import pytest
from pyspark.sql import functions as F

from starkiln import schemas
from starkiln.__main__ import main
from starkiln.catalog import QUERIES
from starkiln.incremental import products
from starkiln.incremental.customers import merge_customers
from starkiln.incremental.sales import (
    fact_table,
    mart_table,
    merge_orders,
    refresh_fact,
    refresh_mart,
    sales_table,
)
from starkiln.jobs import bronze, gold, silver
from starkiln.jobs.build import build_from_files
from starkiln.jobs.run import LoadError, Run, audit_table
from starkiln.operators.checks import QualityError
from starkiln.plans import gold as gold_plans
from starkiln.plans.views import publish_views
from starkiln.quality.suite import QualityGates
from starkiln.sources.compaction import compact
from starkiln.sources.extracts import LOAD_TIME, NEXT_LOAD_TIME
from starkiln.sources.warehouse import STAR_TABLES, Table, Warehouse
from starkiln.streaming.replay import Replay, run_replay
from starkiln.streaming.sales import append_facts, ingest_files
from tests.support import (
    to_multiset,
    expected,
    feed,
    count_rows_written_since,
    write_extracts,
)

SOURCE_FILES = {
    "crm_customer_info": [
        "2,C2, Bo ,Orm,m,,2024-01-01",
        "1,C1,Al,Old,S,F,2023-01-01",
        "1,C1,Al,New,S,F,2024-01-01",
    ],
    "crm_product_info": [
        "1,AA-BB-P1,Tent,5,M ,2023-01-01,2020-01-01",
        "2,AA-BB-P1,Tent,7,M ,2024-03-01,",
    ],
    "crm_sales_details": [
        "O1,p1 ,2,20240105,0,20240112,0,2,-5",
        "O2,P9,1,20240106,20240107,20240113,9,1,9",
        "broken",
    ],
    "erp_customer_location": ["C-1,DE", "C-2,US", "C-2,Peru"],
    "erp_customer_data": ["NASC2,1990-01-01,male"],
    "erp_product_categories": ["AA_BB,Shelter,Tents,No"],
}


@pytest.fixture
def source(tmp_path):
    for name, lines in SOURCE_FILES.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "first.csv").write_text(
            "\n".join([",".join(schemas.BRONZE[name].names), *lines])
        )
    return tmp_path


def collect_order_customers(star_tables):
    return {
        tuple(row)
        for row in gold_plans.star_join(*star_tables)
        .select("order_number", "last_name")
        .collect()
    }


def read_star_tables_by_name(warehouse):
    return [
        warehouse.by_name("gold", name)
        for name in ("fact_sales", "dim_customers", "dim_products")
    ]


def add_first_customer(source_dir):
    """Add a customer that sorts first, shifting every other customer's surrogate key."""
    (source_dir / "crm_customer_info" / "second.csv").write_text(
        "header\n0,C0,Cy,First,S,F,2024-01-01"
    )


def count_selected_partitions(df):
    scan = df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    return scan.selectedPartitions().partitionCount()


def test_build_is_idempotent_and_audits_each_run(source, warehouse):
    first_order = (date(2024, 1, 5), None, date(2024, 1, 12), 10, 2, 0)
    second_order = (date(2024, 1, 6), date(2024, 1, 7), date(2024, 1, 13), 9, 1, 9)
    for _ in range(2):
        run = build_from_files(str(source), warehouse, LOAD_TIME)
        assert to_multiset(warehouse.by_name("gold", "fact_sales")) == to_multiset(
            [
                ("O1", 1, 2, *first_order),
                ("O1", 1, 3, *first_order),
                ("O2", None, 1, *second_order),
            ]
        )
        assert to_multiset(bronze.rejects_table(warehouse).read()) == to_multiset(
            [("crm_sales_details", "first.csv", "broken", "field_count", None, False)]
        )
    customers = warehouse.by_name("gold", "dim_customers")
    orphans = warehouse.by_name("quarantine", "fact_orphans")
    assert to_multiset(
        customers.select("customer_key", "last_name", "country", "new_gen")
    ) == to_multiset(
        [
            (1, "New", "Germany", "Female"),
            (2, "Orm", "Peru", "Male"),
            (3, "Orm", "United States", "Male"),
        ]
    )
    assert to_multiset(
        silver.read_check_results(run)
        .filter("NOT passed")
        .select("check_name", "expected", "actual")
    ) == to_multiset(
        [
            ("sales_reconciliation", 9, 19),
            ("no_customer_fanout", 0, 1),
            ("no_fact_orphans", 0, 1),
        ]
    )
    assert to_multiset(orphans.select("order_number", "country")) == to_multiset(
        [("O2", "Germany")]
    )
    assert to_multiset(
        audit_table(warehouse).read().groupBy("run_id").count().select("count")
    ) == to_multiset([(15,), (15,)])
    assert audit_table(warehouse).version().notes["last_run"] == {
        "run_id": run.run_id,
        "seconds": run.seconds,
    }
    assert run.seconds > run.steps().agg(F.max("seconds")).first()[0]


def test_incremental_merges_propagate_to_gold_until_next_full_load(
    spark, source, warehouse
):
    def merge_product_version(*values):
        products.merge_into_silver(
            warehouse, feed(spark, "crm_product_changes", [values]), NEXT_LOAD_TIME
        )

    build_from_files(str(source), warehouse, LOAD_TIME)
    renamed_customer = (1, "C1", "Al", "Newer", "S", "F", date(2025, 1, 5))
    merge_customers(
        warehouse, feed(spark, "crm_customer_next", [renamed_customer]), NEXT_LOAD_TIME
    )
    merge_orders(
        warehouse,
        feed(spark, "crm_sales_changes", [("O1", "P1", 1, 0, 0, 0, 4, 1, 4)]),
        NEXT_LOAD_TIME,
    )
    merge_product_version(3, "AA-BB-P9", "Peg", 1, "M", datetime(2024, 1, 1), None)
    with Run.start(warehouse) as run:
        gold.load_star_schema(run)
    star_df = gold_plans.star_join(*gold.read_star_schema(warehouse))
    assert to_multiset(
        star_df.select("order_number", "sales_amount", "last_name", "product_name")
    ) == to_multiset([("O1", 4, "Newer", "Tent"), ("O2", 9, "Newer", "Peg")])

    warehouse.store("bronze", {"crm_product_info": feed(spark, "crm_product_info", [])})
    merge_product_version(4, "AA-BB-P4", "Rope", 1, "M", None, None)
    assert to_multiset(
        warehouse.by_name("silver", "silver_products").select("prd_id")
    ) == to_multiset([(4,)])


def test_strict_load_stops_at_rejected_feed_and_leaves_later_tables_unchanged(
    source, warehouse
):
    manifest = bronze.feed_manifest(str(source))
    with Run.start(warehouse) as run:
        bronze.load_feeds(run, manifest)
    for name, lines in SOURCE_FILES.items():
        (source / name / "second.csv").write_text(f"header\n{lines[0]}")

    with pytest.raises(
        LoadError, match="first.csv of feed crm_sales_details"
    ), Run.start(warehouse) as run:
        bronze.load_feeds(run, manifest, max_errors=0, strict=True)
    assert [df.count() for df in silver.read_bronze_tables(warehouse).values()] == [
        4,
        3,
        2,
        3,
        1,
        1,
    ]
    assert to_multiset(run.steps().select("step", "status")) == to_multiset(
        [(1, "ok"), (2, "ok"), (3, "failed")]
    )
    assert (
        bronze.reconcile_line_counts(warehouse)
        .filter("n_lines != n_rows + n_bad + n_withheld")
        .isEmpty()
    )


def test_missing_path_fails_and_empty_directory_truncates_table(source, warehouse):
    def load(path):
        with Run.start(warehouse) as run:
            bronze.load_feeds(run, {"erp_customer_data": str(path)})

    load(source / "erp_customer_data" / "first.csv")
    with pytest.raises(LoadError, match="misspelt"):
        load(source / "misspelt")
    assert warehouse.by_name("bronze", "erp_customer_data").count() == 1
    (source / "nothing").mkdir()
    load(source / "nothing")
    assert warehouse.by_name("bronze", "erp_customer_data").count() == 0


def test_error_outside_any_step_is_audited(warehouse):
    with pytest.raises(ValueError, match="unknown feeds: orders"), Run.start(
        warehouse
    ) as run:
        bronze.load_feeds(run, {"orders": "anywhere"})
    (row,) = run.steps().collect()
    assert (row.step, row.status, row.error) == (
        None,
        "failed",
        "ValueError: unknown feeds: orders",
    )


@pytest.mark.parametrize("failing", STAR_TABLES)
def test_failed_rebuild_commit_preserves_previous_star_schema(
    source, warehouse, monkeypatch, failing
):
    original_next_version = Table.next_version

    def fail_for_target_table(table, *args, **kwargs):
        if table.name == failing:
            raise OSError("power cut")
        return original_next_version(table, *args, **kwargs)

    build_from_files(str(source), warehouse, LOAD_TIME)
    add_first_customer(source)
    with monkeypatch.context() as patch, pytest.raises(LoadError, match="power cut"):
        patch.setattr(Table, "next_version", fail_for_target_table)
        build_from_files(str(source), warehouse, LOAD_TIME)
    for n_customers in (3, 4):
        for star_tables in (
            gold.read_star_schema(warehouse),
            read_star_tables_by_name(warehouse),
        ):
            assert (
                collect_order_customers(star_tables) == {("O1", "Orm"), ("O2", "New")}
                and star_tables[1].count() == n_customers
            )
        if n_customers == 3:
            build_from_files(str(source), warehouse, resume=True)


def test_views_persist_across_sessions_until_next_gold_load(spark, source, warehouse):
    def count_customers_after_attach(suffix):
        reattached = Warehouse(spark, warehouse.root, f"{warehouse.name}_{suffix}")
        reattached.attach()
        assert collect_order_customers(read_star_tables_by_name(reattached)) == {
            ("O1", "Orm"),
            ("O2", "New"),
        }
        return (
            reattached.by_name("gold", "dim_customers").count(),
            gold.read_star_schema(reattached)[1].count(),
        )

    def add_customer(customer_id):
        merge_customers(
            warehouse,
            feed(spark, "crm_customer_next", [(customer_id, *"CABSF", None)]),
            NEXT_LOAD_TIME,
        )

    build_from_files(str(source), warehouse, LOAD_TIME)
    publish_views(warehouse)
    add_customer(0)
    assert count_customers_after_attach("second") == (4, 4)
    with Run.start(warehouse) as run:
        gold.load_star_schema(run)
    add_customer(-1)
    assert count_customers_after_attach("third") == (4, 4)


def test_merge_changes_one_monthly_partition_and_queries_prune_the_rest(
    spark, source, warehouse
):
    (source / "crm_sales_details" / "second.csv").write_text(
        "header\nO3,P1,1,20240301,0,0,1,1,1\nO4,P1,1,0,0,0,1,1,1"
    )
    build_from_files(str(source), warehouse, LOAD_TIME)
    refresh_mart(warehouse)
    initial_versions = {
        table: table.version()
        for table in (
            sales_table(warehouse),
            fact_table(warehouse),
            mart_table(warehouse),
        )
    }
    merge_orders(
        warehouse,
        feed(spark, "crm_sales_changes", [("O3", "P1", 1, 20240302, 0, 0, 4, 1, 4)]),
        LOAD_TIME,
    )
    refresh_fact(warehouse)
    refresh_mart(warehouse)
    assert [
        table.changed_partitions(version, table.version())
        for table, version in initial_versions.items()
    ] == [{"202403"}] * 3

    single_day_df = warehouse.by_name("gold", "fact_sales").filter(
        "order_date = DATE '2024-03-02'"
    )
    since_february_df = warehouse.by_name("gold", "fact_sales_by_month").filter(
        "month_of_order_date >= 202402"
    )
    assert [
        (count_selected_partitions(df), df.count())
        for df in (single_day_df, since_february_df)
    ] == [(1, 1), (1, 1)]
    assert count_selected_partitions(warehouse.by_name("gold", "fact_sales")) == 3


def test_streamed_orders_appear_in_fact_table_exactly_once(spark, source, warehouse):
    def collect_streamed_orders():
        return to_multiset(
            warehouse.by_name("gold", "fact_sales")
            .filter("order_number > 'O2'")
            .select("order_number")
        )

    build_from_files(str(source), warehouse, LOAD_TIME)
    initial_version = fact_table(warehouse).version()
    order_lines = feed(
        spark, "crm_sales_details", [("O3", "P1", 1, 20240107, 0, 0, 4, 1, 4)]
    )
    run_replay(
        partial(append_facts, warehouse), Replay.of_rows(order_lines), deliveries=1
    )
    assert collect_streamed_orders() == to_multiset([("O3",)])
    compact(sales_table(warehouse), max_folders=1)
    file_lines = feed(
        spark,
        "feed_lines",
        [("crm_sales_details", "late.csv", 2, "O4,P1,1,20240108,0,0,1,1,1")],
    )
    run_replay(
        partial(ingest_files, warehouse),
        Replay.of_files(file_lines, "crm_sales_details"),
        deliveries=1,
    )
    refresh_fact(warehouse)
    assert (
        collect_streamed_orders() == to_multiset([("O3",), ("O4",)])
        and count_rows_written_since(fact_table(warehouse), initial_version) == 2
    )

    merge_orders(warehouse, order_lines, NEXT_LOAD_TIME)
    assert (
        silver.check_tables(
            warehouse, silver.read_bronze_tables(warehouse), only=["sales_row_parity"]
        )
        .first()
        .passed
    )
    with Run.start(warehouse) as run:
        gold.load_star_schema(run)
    assert collect_streamed_orders() == to_multiset([("O3",), ("O4",)])


def test_failed_quality_gate_preserves_published_star_schema(source, warehouse):
    def get_row_counts():
        return [
            warehouse.by_name(*name).count()
            for name in (("silver", "silver_sales"), ("gold", "fact_sales"))
        ]

    build_from_files(
        str(source),
        warehouse,
        gates=QualityGates(["sales_row_parity"], strict_dates=True),
    )
    (source / "crm_sales_details" / "second.csv").write_text(
        "h\nO3,P1,1,,20230230,0,1,1,1\nO4,P1,1,-2023011,,,1,1,1"
    )
    with pytest.raises(
        QualityError,
        match="impossible_date failed on crm_sales_details: expected 0, found 2",
    ):
        build_from_files(str(source), warehouse, gates=QualityGates(strict_dates=True))
    assert get_row_counts() == [2, 3]
    with pytest.raises(QualityError) as exc_info:
        build_from_files(
            str(source),
            warehouse,
            resume=True,
            gates=QualityGates(["gender_domain", "sales_reconciliation"]),
        )
    assert (
        exc_info.value.check_name,
        exc_info.value.expected,
        exc_info.value.actual,
    ) == ("sales_reconciliation", 11, 21)
    assert get_row_counts() == [4, 3]
    with pytest.raises(ValueError, match="unknown checks: misspelt"):
        build_from_files(
            str(source), warehouse, resume=True, gates=QualityGates(["misspelt"])
        )


def test_long_and_non_ascii_file_names_are_preserved(spark, tmp_path):
    names = ["продажи_за_январь_центральный_филиал.csv", "n" * 1000, "я, " * 1000]
    lines = [
        ("crm_sales_details", name, *line)
        for name in names
        for line in enumerate(SOURCE_FILES["crm_sales_details"], 1)
    ]
    data_dir = write_extracts(tmp_path, {"feed_lines": lines})
    for query in ("bronze_rejects", "stream_sales_ingest"):
        assert to_multiset(
            QUERIES[query](spark, data_dir).select("file_name")
        ) == to_multiset(zip(names))


def test_cli_builds_warehouse_layer_by_layer(spark, source, warehouse, capsys):
    def run_cli(command, *options):
        exit_code = main(
            [command, "--warehouse", warehouse.root, "--name", warehouse.name, *options]
        )
        return exit_code, "".join(capsys.readouterr())

    (source / "manifest.json").write_text(
        json.dumps({name: f"{source}/{name}/first.csv" for name in SOURCE_FILES})
    )
    assert run_cli("load-silver")[0] == 1
    assert run_cli("load-bronze", "--manifest", f"{source}/manifest.json")[0] == 0
    assert run_cli("load-silver", "--load-time", "2024-06-01T08:00")[0] == 0
    assert warehouse.by_name(
        "silver", "silver_sales"
    ).first().dwh_create_date == datetime(2024, 6, 1, 8)
    assert run_cli("check")[0] == 0
    exit_code, output = run_cli("check", "--require")
    assert (
        exit_code == 1
        and "sales_reconciliation failed on silver_sales: expected 9, found 19"
        in output
    )
    assert (
        run_cli("load-silver", "--strict-dates", "--require", "sales_reconciliation")[0]
        == 1
    )
    assert run_cli("publish-views")[0] == 0
    statement = f"SELECT sum(sales_amount) FROM {warehouse.name}_gold.fact_sales"
    assert run_cli("sql", statement, "--output", f"{source}/sum")[0] == 0
    assert to_multiset(spark.read.parquet(f"{source}/sum")) == to_multiset([(29,)])


def test_cli_lists_and_runs_queries(spark, awkward_folder, capsys):
    assert (
        main(["list"])
        == main(["query", "measure_totals", "--extracts", awkward_folder])
        == 0
    )
    output = capsys.readouterr().out
    assert "fact_sales: The sales fact" in output and "|silver|" in output
