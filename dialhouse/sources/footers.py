"""Group Parquet files by the schema stored in their footers."""

import hashlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cache

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from dialhouse.storage import arrow_uri


def group_files_by_schema(spark: SparkSession, files: Sequence[str]) -> list[list[str]]:
    """Group file URIs by schema, reading all footers on the executors in a single job.

    A file that Arrow cannot open (e.g. on a filesystem only Spark can access) gets its own group.
    """

    def hash_schemas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resolve_filesystem = cache(pyarrow.fs.FileSystem.from_uri)

        def hash_file_schema(folder: str, name: str) -> bytes | None:
            try:
                filesystem, path = resolve_filesystem(folder)
                schema = pq.read_schema(f"{path}/{name}", filesystem=filesystem)
            except (OSError, pa.ArrowException):
                return None
            return hashlib.sha256(schema.serialize()).digest()

        for batch in batches:
            digests = map(
                hash_file_schema, batch["folder"].to_pylist(), batch["name"].to_pylist()
            )
            yield pa.record_batch(
                {"place": batch["place"], "digest": pa.array(digests, pa.binary())}
            )

    folders, names = zip(*(file.rsplit("/", 1) for file in files))
    listing = pa.table(
        {
            "place": range(len(files)),
            "folder": list(map(arrow_uri, folders)),
            "name": names,
        }
    )
    files_df = spark.createDataFrame(listing).repartitionByRange(
        spark.sparkContext.defaultParallelism, "place"
    )
    groups = defaultdict(list)
    for index, digest in sorted(
        files_df.mapInArrow(hash_schemas, "place long, digest binary").collect()
    ):
        groups[bytes(digest) if digest else index].append(files[index])
    return list(groups.values())
