"""Rule-based matching on customer number, or on birth date and fuzzy name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkiln.functions.text import match_key
from starkiln.operators.checks import find_duplicate_keys
from starkiln.operators.graph import connected_components
from starkiln.operators.joins import (
    stage_distinct_keys,
    lookup_join,
    stage_for_lookup,
    semi_join_keys,
)
from starkiln.operators.shaping import drop_null_keys, union_all
from starkiln.operators.similarity import expand_member_pairs, find_one_edit_pairs
from starkiln.plans.gold import join_erp
from starkiln.session import run_concurrently
from starkiln.sources.scratch import stage


def find_likely_duplicates(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Find all pairs of silver customers with the same birth date and full names within edit distance 1."""
    members = _customer_match_groups(customers, demographics)
    exact_links = find_duplicate_keys(members, ["group"]).select(
        F.col("group").alias("group_a"), F.col("group").alias("group_b")
    )
    links = stage(exact_links.union(_find_similar_groups(members)))
    linked_members = semi_join_keys(
        members,
        F.col("group"),
        stage_distinct_keys(links, F.explode(F.array("group_a", "group_b"))),
    )
    return (
        expand_member_pairs(links, linked_members)
        .groupBy(
            F.least("member_a", "member_b").alias("customer_id_a"),
            F.greatest("member_a", "member_b").alias("customer_id_b"),
        )
        .agg(
            F.min("group_a.birthdate").alias("birthdate"),
            F.min((F.col("group_a") != F.col("group_b")).cast("int")).alias(
                "name_distance"
            ),
        )
    )


def build_identity_clusters(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Cluster silver customers into connected components linked by customer number or as likely duplicates.

    Customers with the same number, or the same name and birth date, are linked to their group's minimum ID rather
    than pairwise. This produces the same components with a linear number of edges.
    """
    members = _customer_match_groups(customers, demographics)
    number_members = customers.select(
        match_key("cst_key").alias("group"), F.col("cst_id").alias("member")
    )
    edge_dfs = run_concurrently(
        customers.sparkSession,
        lambda: _within_group_edges(stage(number_members.filter(F.col("group") != ""))),
        lambda: _within_group_edges(members),
        lambda: _similar_group_edges(members),
    )
    components = connected_components(union_all(edge_dfs)).withColumnRenamed(
        "node", "cst_id"
    )
    return customers.join(components, "cst_id", "left").select(
        F.col("cst_id").alias("customer_id"),
        F.coalesce("component", "cst_id").alias("master_id"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
    )


def _customer_match_groups(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Map each customer ID (``member``) to a (birth date, full name) ``group``, with one row per ID and birth date."""
    named_customers = customers.filter(
        (F.col("cst_firstname") != "") & (F.col("cst_lastname") != "")
    )
    birthdates = (
        drop_null_keys(demographics, "bdate")
        .select(match_key("cid").alias("cid"), "bdate")
        .distinct()
    )
    named_customers = stage_for_lookup(
        named_customers.select("cst_id", "cst_key", "cst_firstname", "cst_lastname"),
        birthdates,
    )
    full_name = F.upper(F.concat_ws(" ", "cst_firstname", "cst_lastname"))
    group = F.struct(F.col("bdate").alias("birthdate"), full_name.alias("name")).alias(
        "group"
    )
    return stage(
        drop_null_keys(join_erp(named_customers, birthdates), "bdate").select(
            group, F.col("cst_id").alias("member")
        )
    )


def _find_similar_groups(members: DataFrame) -> DataFrame:
    pairs = find_one_edit_pairs(
        members.select("group.*").distinct(), ["birthdate"], "name"
    )
    groups = [
        F.struct("birthdate", F.col(f"name_{side}").alias("name")).alias(
            f"group_{side}"
        )
        for side in "ab"
    ]
    return pairs.select(*groups)


def _within_group_edges(members: DataFrame) -> DataFrame:
    min_ids = stage(
        find_duplicate_keys(members, ["group"], F.min("member").alias("first"))
    )
    return (
        lookup_join(members, min_ids, "group", "inner")
        .select("member", "first")
        .toDF("id_a", "id_b")
    )


def _similar_group_edges(members: DataFrame) -> DataFrame:
    edges = _find_similar_groups(members)
    min_ids = members.groupBy("group").agg(F.min("member"))
    for side in "ab":
        edges = edges.join(min_ids.toDF(f"group_{side}", f"id_{side}"), f"group_{side}")
    return edges.select("id_a", "id_b")
