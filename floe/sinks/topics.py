"""A topic kept as files in Kafka's column layout, to which micro-batches are published exactly once.

Every batch is one transaction.  Its messages and then the offsets at which its partitions end
are written to folders named by the batch, which a retried batch replaces.  Readers see a batch
once its end offsets are there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from floe.sources.tables import TOPIC_RECORD

PARTITIONS = 8
ENDS = "partition int, next bigint, batch bigint"


def _last_committed(spark: SparkSession, folder: str) -> int:
    """The number of the last batch whose end offsets are there, -1 before the first."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/ends/batch=*/_SUCCESS")
    done = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    return max((int(f.getPath().getParent().getName().removeprefix("batch=")) for f in done), default=-1)


def publish(messages: DataFrame, folder: str, topic: str, batch_id: int, order_by: list[str], partitions: int = PARTITIONS) -> None:
    """Append ``messages`` to the topic at ``folder`` as the transaction ``batch_id``.

    ``messages`` has ``key`` and ``value`` (binary), ``timestamp``, and the columns ``order_by``,
    which tell all messages of the batch apart and order those of a partition.  Messages with a
    key go to the partition of their key, others are spread over all.
    """
    spark = messages.sparkSession
    placed = messages.withColumn("partition", F.pmod(F.when(F.col("key").isNotNull(), F.xxhash64("key"))
                                                     .otherwise(F.xxhash64(*order_by)), F.lit(partitions)).cast("int"))
    earlier = (spark.read.schema(ENDS).parquet(f"{folder}/ends") if _last_committed(spark, folder) >= 0 else spark.createDataFrame([], ENDS))
    # One row for each partition of the topic.
    start = earlier.where(F.col("batch") < batch_id).groupBy("partition").agg(F.max("next").alias("start"))
    row = F.row_number().over(Window.partitionBy("partition").orderBy(*order_by))
    numbered = (placed.withColumn("row", row).join(F.broadcast(start), "partition", "left")
                .withColumn("offset", F.coalesce("start", F.lit(0)) + F.col("row") - 1)
                .withColumn("topic", F.lit(topic)).withColumn("timestampType", F.lit(0)))
    path = f"{folder}/messages/batch={batch_id}"
    numbered.select(*TOPIC_RECORD.fieldNames()).write.mode("overwrite").parquet(path)
    ends = spark.read.schema(TOPIC_RECORD).parquet(path).groupBy("partition").agg((F.max("offset") + 1).alias("next"))
    ends.coalesce(1).write.mode("overwrite").parquet(f"{folder}/ends/batch={batch_id}")


def read_topic(spark: SparkSession, folder: str) -> DataFrame:
    """All messages of committed batches, with their topic, partition and offset."""
    last = _last_committed(spark, folder)
    if last < 0:
        return spark.createDataFrame([], TOPIC_RECORD)
    messages = spark.read.schema(T.StructType([*TOPIC_RECORD.fields, T.StructField("batch", T.LongType())])).parquet(f"{folder}/messages")
    return messages.where(F.col("batch") <= last).drop("batch")
