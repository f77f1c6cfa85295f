"""Reading the corpus tables and keeping intermediate results.

Intermediate tables are Parquet datasets under the folder that
``spark.checkpoint.dir`` names, so every executor can read them again after
another one is lost.
"""

from __future__ import annotations

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tillgate.sources.storage import new_workspace
from tillgate.sources.tables import read_table

SLICE_BYTES = 2 << 20
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back, which also cuts its lineage.

    The shuffle files behind it are of no more use then and are removed at once.
    """
    path = new_workspace(df.sparkSession, name)
    conf = df.sparkSession.conf
    before = conf.get(_CLEAN_UP, None)
    conf.set(_CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.unset(_CLEAN_UP) if before is None else conf.set(_CLEAN_UP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(batches, column: str = "text", limit: int = SLICE_BYTES):
    """Cut Arrow batches into runs of whole rows of about ``limit`` text bytes.

    Work arrays are several times the size of the text, so this bounds the
    memory of a task by the limit or by its longest single text.
    """
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        start = total = 0
        for row, size in enumerate(sizes.tolist()):
            if total and total + size > limit:
                yield batch.slice(start, row - start)
                start, total = row, 0
            total += size
        if start < batch.num_rows:
            yield batch.slice(start)
