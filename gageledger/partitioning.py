"""Partitioning scheme for tables updated by streams, so that a micro-batch touches only some partitions."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from gageledger.schemas import TEXT, Table

ID_RANGE_SETTING = "spark.gageledger.idsPerPartition"
SERIAL_BUCKETS_SETTING = "spark.gageledger.serialPartitions"


def partition_column(spark: SparkSession, table: Table) -> tuple[str, Column]:
    """Return the name and expression of the `partitionBy` column: an id range or a serial number hash bucket.

    The name includes the configured value to distinguish partitions written with a different setting.
    """
    key = table.partition_key
    if table.schema[key].dataType == TEXT:
        num_buckets = int(spark.conf.get(SERIAL_BUCKETS_SETTING, "16"))
        return f"{key}_mod_{num_buckets}", pmod(xxhash64(key), lit(num_buckets))
    ids_per_partition = int(spark.conf.get(ID_RANGE_SETTING, "1000000"))
    return f"{key}_div_{ids_per_partition}", expr(
        f"coalesce({key} DIV {ids_per_partition}, -1)"
    )
