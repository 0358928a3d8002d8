"""Read the tables in a corpus directory, each stored as a Parquet file or directory.

- ``documents``: doc_id, text, lang, source
- ``pages``: page_id, url, html
- ``benchmark``: item_id, text
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.files import Location
from riskloom.sources.tables import table_path

# Spark's minimum file split size.
_SPLIT_BYTES = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of a table, repartitioning it if it is too small to yield one split per core."""
    path = table_path(data_dir, table_name)
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    return (
        df.repartition(parallelism)
        if Location(spark, path).size() < parallelism * _SPLIT_BYTES
        else df
    )
