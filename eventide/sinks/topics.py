"""Writing records to message topics.

``TopicWriter`` hands records (``topic, part_no, msg_key, msg_value``) to a
Spark sink. With ``format="kafka"`` they go through Spark's Kafka connector
(columns ``topic, partition, key, value``; all replicas must acknowledge and a
failed send is retried once). With any file format (the default, Parquet) the
topic log is a folder partitioned by topic, which is also what tests read
back.

Placement when a record has no pinned partition: Kafka's producer hashes the
key or spreads keyless records itself, so ``partition`` is left null. The
file log puts keys into the same partitions as such producers do
(``functions.placement``) and spreads keyless records evenly. A caller's
``partitioner`` decides instead where one is given.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from eventide.functions.placement import key_partition

# Partition of a record from its topic, key and value and the topic's partition count.
Partitioner = Callable[[Column, Column, Column, Column], Column]


def spread_by_key(topic: Column, key: Column, value: Column, count: Column) -> Column:
    """Equal keys together, records without a key in turn over all partitions."""
    turn = F.when(count > 0, F.pmod(F.monotonically_increasing_id(), count).cast("int"))
    return F.when(key.isNotNull(), key_partition(key, count)).otherwise(turn)


def producer_partition(topic: Column, key: Column, value: Column, count: Column) -> Column:
    """Keyed records where producers put their keys; others are left to the writer."""
    return key_partition(key, count)


def first_partition(topic: Column, key: Column, value: Column, count: Column) -> Column:
    """Example of a caller's partitioner: every record in partition 0."""
    return F.lit(0)


KAFKA_PRODUCER_OPTIONS = {"kafka.acks": "all", "kafka.retries": "1"}


@dataclass
class TopicWriter:
    format: str = "parquet"
    path: str | None = None
    options: dict[str, str] = field(default_factory=dict)
    partitioner: Partitioner | None = None

    def _place(self, records: DataFrame, layout: DataFrame) -> DataFrame:
        """Give every record without a pinned partition the one that the partitioner names."""
        counts = layout.select(F.col("topic").alias("_t"), "part_count")
        choose = self.partitioner or spread_by_key
        part = F.coalesce("part_no", choose(records["topic"], F.col("msg_key"), F.col("msg_value"), F.col("part_count")))
        return records.join(counts, records["topic"] == counts["_t"], "left").withColumn("part_no", part).drop("_t", "part_count")

    def deliver(self, records: DataFrame, layout: DataFrame) -> dict[str, int]:
        """Write ``records`` once and return how many of them the write took for each topic of ``layout``."""
        names = [row["topic"] for row in layout.select("topic").distinct().collect()]
        if not names:
            return {}
        delivery = Observation()
        counts = [F.count_if(F.col("topic") == name).alias(str(i)) for i, name in enumerate(names)]
        self.write(records.observe(delivery, *counts), layout)
        return {name: delivery.get[str(i)] for i, name in enumerate(names)}

    def write(self, records: DataFrame, layout: DataFrame | None = None) -> None:
        """Write ``records`` once; raises if the write fails."""
        if self.format == "kafka":
            placed = records if self.partitioner is None or layout is None else self._place(records, layout)
            out = placed.select(
                "topic",
                F.col("part_no").alias("partition"),
                F.col("msg_key").alias("key"),
                F.col("msg_value").alias("value"),
            )
            out.write.format("kafka").options(**KAFKA_PRODUCER_OPTIONS, **self.options).save()
            return
        if self.path is None:
            raise ValueError("a file topic log needs a path")
        placed = records if layout is None else self._place(records, layout)
        placed.write.format(self.format).options(**self.options).mode("append").partitionBy("topic").save(
            self.path
        )
