"""Schema, partitioning and index definitions for warehouse tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from dialhouse.quoting import identifier

STAGING_SUFFIX = "_staging"


@dataclass(frozen=True)
class TableLayout:
    """A table's name and its ``columns`` with their Spark SQL types, in order.

    The ``required`` columns must not be null. Rows are partitioned by the SQL expression
    ``partition_by``, normally a day or an hour: loads mostly replace recent rows, so they touch few
    partitions. The ``indexed`` columns are also stored in a narrow index table, which merges use
    to look up each row's folder.
    """

    name: str
    columns: Mapping[str, str]
    required: Sequence[str] = ()
    partition_by: str | None = None
    indexed: Sequence[str] = ()

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(
            ", ".join(
                f"{identifier(name)} {dtype}" for name, dtype in self.columns.items()
            )
        )

    @property
    def staging(self) -> "TableLayout":
        """The staging table's layout. Staging is always fully scanned, so it needs no partitions or index."""
        return replace(
            self, name=self.name + STAGING_SUFFIX, partition_by=None, indexed=()
        )

    def with_columns_of(self, df: DataFrame) -> "TableLayout":
        # Use an explicit type, because what "timestamp" resolves to depends on the session config.
        columns = {
            name: "timestamp_ltz" if dtype == "timestamp" else dtype
            for name, dtype in df.dtypes
        }
        return replace(self, columns=columns)
