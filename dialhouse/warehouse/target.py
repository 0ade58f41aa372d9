"""The interface for load targets, whether on Spark's own storage or in an external warehouse."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame

from dialhouse.operators.merge import MergeRule

# Validation callback for rows being loaded into a table. It aborts the load by raising.
type Inspection = Callable[[DataFrame], None]


@dataclass(frozen=True)
class LoadReport:
    """Metrics for a load. ``seconds`` holds the duration of each stage. Batch reports can be combined with ``+``."""

    source_rows: int = 0
    missing_id_rows: int = 0
    staged_rows: int = 0
    inserted_rows: int = 0
    replaced_rows: int = 0
    seconds: Mapping[str, float] = field(default_factory=dict, compare=False)

    @property
    def duplicates_removed(self) -> int:
        return self.source_rows - self.missing_id_rows - self.staged_rows

    @property
    def wrote(self) -> bool:
        """Whether any table was written to. Staging is always written first."""
        return "stage" in self.seconds

    def __add__(self, other: "LoadReport") -> "LoadReport":
        return LoadReport(
            self.source_rows + other.source_rows,
            self.missing_id_rows + other.missing_id_rows,
            self.staged_rows + other.staged_rows,
            self.inserted_rows + other.inserted_rows,
            self.replaced_rows + other.replaced_rows,
            {
                **self.seconds,
                **{
                    stage: self.seconds.get(stage, 0) + elapsed
                    for stage, elapsed in other.seconds.items()
                },
            },
        )

    def summary(self, detailed: bool = True) -> str:
        counts = f"{self.staged_rows} rows staged, {self.inserted_rows} inserted, {self.replaced_rows} replaced"
        details = f"{self.source_rows} read, {self.missing_id_rows} without id, {self.duplicates_removed} duplicates"
        timings = ", ".join(
            f"{stage} {seconds:.1f} s" for stage, seconds in self.seconds.items()
        )
        return "; ".join(filter(None, (counts, detailed and details, timings)))


class Target(Protocol):
    """A target table with an associated staging table."""

    name: str

    def progress_folder(self, source: str) -> str:
        """Return the checkpoint folder tracking files loaded into this table from the ``source`` folder."""

    def load(
        self,
        batch_df: DataFrame,
        rule: MergeRule | None,
        *,
        before_merge: Inspection | None,
        empty_staging: bool,
    ) -> LoadReport:
        """Overwrite the staging table with the batch, then merge it into the target atomically.

        If ``rule`` is ``None``, the batch is only staged.
        """
