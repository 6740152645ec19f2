"""Upsert into a stored table by key, rewriting only the affected partitions."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame

from starkiln.operators.joins import stage_distinct_keys, semi_join_keys, anti_join_keys
from starkiln.session import run_concurrently
from starkiln.sources.scratch import scratch_scope
from starkiln.sources.warehouse import Table


def replace_keys(
    table: Table,
    key: Column,
    changes_df: DataFrame,
    rebuild: Callable[[DataFrame], DataFrame],
    **metadata: Any
) -> None:
    """Replace the stored rows for every key in ``changes_df`` with the output of ``rebuild``.

    ``rebuild`` is called once with the existing rows for all changed keys. The key must determine a row's partition.
    All affected partitions and ``metadata`` are written in a single commit.
    """
    with scratch_scope():
        if not table.version().folders:
            table.replace(rebuild(table.read()), **metadata)
            return
        changed_keys, partitions = run_concurrently(
            table.spark,
            lambda: stage_distinct_keys(changes_df, key),
            lambda: table.partitions_of(changes_df),
        )
        existing_df = table.read(partitions)
        rebuilt_df = rebuild(semi_join_keys(existing_df, key, changed_keys))
        table.rewrite(
            partitions,
            anti_join_keys(existing_df, key, changed_keys).unionByName(rebuilt_df),
            **metadata
        )
