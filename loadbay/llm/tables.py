"""Reading input tables and keeping intermediate ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from loadbay.session import new_state_dir


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


#: Whether Spark removes an action's shuffle files as soon as it is done.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str, partition_by: list[str] | None = None, free_shuffles: bool = False) -> DataFrame:
    """Write ``df`` as Parquet into the cluster's shared folder and read it
    back: later steps start from the files, also after executors are lost.
    With ``free_shuffles``, what was shuffled for it leaves the disks at once."""
    path = new_state_dir(df.sparkSession, name)
    conf = df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES)
    conf.set(FREE_SHUFFLES, str(free_shuffles or before == "true").lower())
    try:
        df.write.partitionBy(*partition_by or []).parquet(path)
    finally:
        conf.set(FREE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(doc_id: Column | str, folds: int = 5) -> Column:
    """A document's fold, 0 to ``folds - 1``, from the CRC-32 of its id's text."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(doc_id.cast("string").cast("binary")) % folds
