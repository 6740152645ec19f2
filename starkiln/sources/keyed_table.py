"""A merge-on-read table whose upsert cost scales with the affected rows rather than the table size.

Upserts are append-only: they write each changed key's new rows, or a tombstone if the key was deleted. A generation
number hides the key's older rows from readers until compaction removes them. Files are sorted by key hash, so that
Parquet statistics let point lookups skip most of the data.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starkiln.operators.joins import stage_distinct_keys, semi_join_keys
from starkiln.operators.shaping import union_all
from starkiln.sources.extracts import create_local_dataframe
from starkiln.sources.ledger import Version
from starkiln.sources.publishing import OWN_ROWS
from starkiln.sources.scratch import scratch_scope, stage
from starkiln.sources.warehouse import Table, Warehouse

# Maximum number of keys to push down as a scan filter. More would touch most of a table's pages anyway.
_MAX_FILTER_KEYS = 1000


class KeyedTable(Table):
    """A table that supports upserts by ``key``, a SQL expression. Key matching is null-safe."""

    def __init__(self, warehouse: Warehouse, layer: str, name: str, key: str):
        super().__init__(warehouse, layer, name)
        key_struct = f"struct({key} AS key)"
        self.key = F.expr(key_struct)
        self._newest = f"""
            SELECT * FROM {OWN_ROWS} LEFT ANTI JOIN (
                SELECT {key_struct} AS _changed, max(_generation) AS _newest FROM {OWN_ROWS}
                WHERE _generation > 0 GROUP BY ALL
            ) ON {key_struct} = _changed AND _generation < _newest"""
        self._visible = f"SELECT * EXCEPT (_digest, _generation, _gone) FROM ({self._newest}) WHERE NOT _gone"

    def rows_of(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for ``keys_df``, the output of ``stage_distinct_keys`` for this table's key."""
        stored_df = self.stored_rows(self.version())
        key_hashes = [
            key_hash
            for (key_hash,) in keys_df.select(F.xxhash64("_key")).take(
                _MAX_FILTER_KEYS + 1
            )
        ]
        if len(key_hashes) <= _MAX_FILTER_KEYS:
            stored_df = stored_df.filter(
                f"_digest IN ({', '.join(f'{key_hash}L' for key_hash in key_hashes) or 'NULL'})"
            )
        return self.spark.sql(
            self._visible, rows=semi_join_keys(stored_df, self.key, keys_df)
        )

    def upsert(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        **notes: Any,
    ) -> None:
        """Replace the rows of every key in ``updates_df`` with the result of ``merge_fn``.

        ``merge_fn`` receives the existing rows of all those keys in one DataFrame. Unchanged keys are not rewritten.
        """
        version = self.version()
        with scratch_scope():
            if not version.folders:
                self.replace(merge_fn(self.read()), **notes)
                return
            existing_df = stage(self.rows_of(stage_distinct_keys(updates_df, self.key)))
            changes_df = self._changes(
                existing_df, merge_fn(existing_df), generation=version.number + 1
            )
            self.commit(self._sorted_draft(changes_df), replacing=(), **notes)
        self.publish()

    def create(self, schema: StructType) -> "KeyedTable":
        return super().create(
            self._marked(create_local_dataframe(self.spark, [], schema), 0).schema,
            self._visible,
        )

    def draft(self, rows: DataFrame, observation: Observation | None = None) -> Version:
        """Write a draft at generation 0, so that bulk overwrites and appends do not supersede other rows by key."""
        return self._sorted_draft(self._marked(rows, 0), observation)

    def gather(self, folders: Sequence[str], version: Version) -> Version:
        """Compact ``folders`` into a draft. Only a full compaction can drop tombstones and reset generations."""
        if len(folders) == len(version.folders):
            return self.draft(self.read(version=version))
        stored_df = self.stored_rows(replace(version, folders=folders))
        return self._sorted_draft(self.spark.sql(self._newest, rows=stored_df))

    def _changes(
        self, old_df: DataFrame, new_df: DataFrame, generation: int
    ) -> DataFrame:
        """Return the new rows of each changed key and a tombstone for each deleted key."""
        signed_df = stage(
            union_all(
                [
                    old_df.withColumn("_sign", F.lit(-1)),
                    new_df.withColumn("_sign", F.lit(1)),
                ]
            )
        )
        by_row = signed_df.groupBy(
            self.key.alias("_key"), F.struct(*old_df.columns).alias("row")
        )
        row_diff_df = by_row.agg(
            F.sum("_sign").alias("net"), F.max("_sign").alias("top")
        )
        key_aggs = (
            F.bool_or(F.col("net") != 0).alias("differs"),
            F.max("top").alias("top"),
            F.min("row").alias("row"),
        )
        changed_keys_df = stage(
            row_diff_df.groupBy("_key").agg(*key_aggs).filter("differs")
        )
        upserts_df = semi_join_keys(
            signed_df.filter(F.col("_sign") > 0).drop("_sign"),
            self.key,
            changed_keys_df.select("_key"),
        )
        tombstones_df = changed_keys_df.filter(F.col("top") < 0).select("row.*")
        return self._marked(upserts_df, generation).unionByName(
            self._marked(tombstones_df, generation, gone=True)
        )

    def _marked(self, df: DataFrame, generation: int, gone: bool = False) -> DataFrame:
        metadata_columns = {
            "_digest": F.xxhash64(self.key),
            "_generation": F.lit(generation).cast("long"),
            "_gone": F.lit(gone),
        }
        return df.withColumns(metadata_columns)

    def _sorted_draft(
        self, df: DataFrame, observation: Observation | None = None
    ) -> Version:
        draft = super().draft(
            df.hint("rebalance").sortWithinPartitions("_digest"), observation
        )
        return replace(draft, view=self._visible)
