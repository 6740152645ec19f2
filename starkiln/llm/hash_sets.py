"""Sets of 64-bit hashes small enough to broadcast, so membership checks avoid shuffling document text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkiln.llm.batches import sizes_to_offsets
from starkiln.llm.documents import with_row_key, row_key
from starkiln.operators.joins import lookup_join

MAX_HASHES_SETTING = "spark.starkiln.maxBroadcastHashes"
DEFAULT_MAX_HASHES = 4_000_000


@dataclass(frozen=True)
class HashSet:
    """A set of hashes broadcast as a sorted array, using eight bytes per member."""

    members: Broadcast

    @classmethod
    def if_small(cls, hashes: DataFrame) -> "HashSet | None":
        """Build a set from a staged column, or return None if its row count exceeds the session's configured limit."""
        spark = hashes.sparkSession
        if hashes.count() > int(
            spark.conf.get(MAX_HASHES_SETTING, str(DEFAULT_MAX_HASHES))
        ):
            return None
        return cls(
            spark.sparkContext.broadcast(np.sort(hashes.toArrow()[0].to_numpy()))
        )

    def holds(self, hashes: Column) -> Column:
        """Test each element of an array column for membership. Null arrays are treated as empty."""
        members = self.members

        # Scalar UDFs can share one Python worker, unlike iterator UDFs.
        @F.arrow_udf("array<boolean>")
        def check_membership(arrays: pa.Array) -> pa.Array:
            values = arrays.flatten().to_numpy()
            offsets = sizes_to_offsets(arrays.value_lengths().fill_null(0).to_numpy())
            is_member = members.value.searchsorted(
                values, "right"
            ) > members.value.searchsorted(values, "left")
            return pa.ListArray.from_arrays(offsets.astype(np.int32), is_member)

        return check_membership(hashes)


def drop_rows(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop rows whose ``row_key`` is in the staged ``key`` column. Fall back to an anti join for large key sets."""
    if excluded_hashes := HashSet.if_small(keys.select(F.xxhash64("key"))):
        return docs.filter(~excluded_hashes.holds(F.array(F.xxhash64(row_key())))[0])
    return lookup_join(with_row_key(docs), keys, "key", "left_anti").select("row.*")
