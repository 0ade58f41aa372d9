"""Trace a single contact through the load to find the stage at which a value is lost."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialhouse.feeds import contacts
from dialhouse.feeds.contacts import HANDLING_COLUMNS, ID, UPDATED
from dialhouse.functions.text import cleaned
from dialhouse.operators.fields import Field
from dialhouse.operators.ranking import keep_max_per_key
from dialhouse.operators.schema import union_with_labels
from dialhouse.session import materialize


def trace_contact_stages(
    records: DataFrame, contact_id: str, rows_per_stage: int = 200
) -> DataFrame:
    """Return a contact's first rows at the source, flattened, versions and latest stages, numbered by ``place``.

    Each stage is computed over all of the contact's rows; ``rows_per_stage`` only limits the output.
    """
    row = Field.row(records)
    contact_id = contact_id.strip(" ")
    # A "contains" predicate can be pushed down to Parquet, but a comparison on trimmed text cannot.
    pushdown_filter = row.child("ContactId").as_text().contains(contact_id)
    contact_rows = records.filter(
        pushdown_filter & (contacts.business_id(records) == contact_id)
    )
    source_columns = [
        row.child("row_id").as_type("bigint").alias("row_id"),
        cleaned(row.child("LastUpdateTimestamp").as_text()).alias("update_text"),
    ]
    ranked = materialize(
        contacts.rank_duplicates(
            contact_rows, *HANDLING_COLUMNS, "source_file", carry=source_columns
        )
    )

    def select_first_rows(df: DataFrame, order_by: str = UPDATED) -> DataFrame:
        sort_columns = [order_by, "source_file", "row_id"]
        row_number = (
            F.row_number()
            .over(Window.partitionBy(ID).orderBy(*sort_columns))
            .alias("place")
        )
        first_rows = df.orderBy(*sort_columns).limit(rows_per_stage)
        return first_rows.select(
            row_number, "row_id", UPDATED, *HANDLING_COLUMNS, "source_file"
        )

    stages = {
        "source": select_first_rows(ranked, order_by="update_text"),
        "flattened": select_first_rows(ranked),
        "versions": select_first_rows(
            keep_max_per_key(ranked, [UPDATED], ["copy_rank"])
        ),
        "latest": select_first_rows(
            keep_max_per_key(ranked, [ID], [UPDATED, "copy_rank"])
        ),
    }
    return union_with_labels("stage", stages)
