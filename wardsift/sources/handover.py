"""Overwrite a plain Parquet folder for downstream consumers outside the library.

Spark's overwrite mode deletes the target folder, including any unrelated files. Instead, part files
here have fixed names and are overwritten in place; surplus parts are rewritten with zero rows.
"""

import math

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from wardsift.runtime import folders
from wardsift.runtime.scratch import materialize

ROWS_PER_PART = 1_000_000


def overwrite_part_files(df: DataFrame, folder: str) -> None:
    """Overwrite the part files in `folder` with `df`, writing in parallel on the executors.

    The data is materialized before any part file is modified. The write is not atomic: if the job
    is interrupted after that, the folder holds a mix of old and new files until it is rerun.
    """
    spark = df.sparkSession
    materialized = materialize(df, "handover")
    file_stems = (
        name.removesuffix(".parquet")
        for name in folders.list_names_descending(spark, folder)
    )
    max_part_id = max((int(stem) for stem in file_stems if stem.isdigit()), default=0)
    num_parts = max(max_part_id + 1, math.ceil(materialized.count / ROWS_PER_PART))
    uri = folders.qualify_path(spark, folder)
    schema = to_arrow_schema(materialized.rows.schema)

    def write_part(part_key: pa.Table, part_rows: pa.Table) -> pa.Table:
        fs, path = FileSystem.from_uri(uri)
        fs.create_dir(path)
        table = part_rows.select(schema.names).cast(schema)
        pq.write_table(
            table, f"{path}/{part_key['part'][0].as_py():06d}.parquet", filesystem=fs
        )
        return part_key

    bucketed_df = materialized.rows.withColumn(
        "part", F.pmod(F.xxhash64(*df.columns), F.lit(num_parts))
    )
    all_parts = spark.range(num_parts).toDF("part").groupBy("part")
    all_parts.cogroup(bucketed_df.groupBy("part")).applyInArrow(
        write_part, "part long"
    ).count()
