from __future__ import annotations

from pyspark.sql import functions as F

from eventide.functions.placement import MULTIPLIER, SEED, key_partition, murmur2
from eventide.plans import topics
from eventide.sinks.topics import TopicWriter

# Published test values of the producers' hash, as signed numbers.
PUBLISHED = {"21": -973932308, "foobar": -790332482, "abc": 479470107, "": 275646681}


def _murmur2(data: bytes) -> int:
    def times(value):
        return value * MULTIPLIER % 2**32

    hashed = SEED ^ len(data)
    whole = len(data) // 4 * 4
    for at in range(0, whole, 4):
        word = times(int.from_bytes(data[at : at + 4], "little"))
        hashed = times(hashed) ^ times(word ^ (word >> 24))
    if data[whole:]:
        hashed = times(hashed ^ int.from_bytes(data[whole:], "little"))
    hashed = times(hashed ^ (hashed >> 13))
    return hashed ^ (hashed >> 15)


def test_hash_gives_published_values(spark):
    rows = spark.createDataFrame([(k,) for k in [*PUBLISHED, "é漢字", "x" * 1001, None]], "k string")
    got = {r.k: r.h for r in rows.select("k", murmur2(F.col("k")).alias("h")).collect()}
    assert {k: got[k] for k in PUBLISHED} == {k: v % 2**32 for k, v in PUBLISHED.items()}
    assert all(h == (None if k is None else _murmur2(k.encode())) for k, h in got.items())


def test_no_partition_without_a_key_or_a_partition_count(spark):
    rows = spark.createDataFrame([("21", 6), ("abc", 6), (None, 6), ("21", 0), ("21", None)], "k string, n int")
    assert [r[0] for r in rows.select(key_partition(F.col("k"), F.col("n"))).collect()] == [0, 3, None, None, None]


def test_requests_go_where_producers_put_their_keys(spark, odd, scratch):
    placed = {r.request_id: r for r in topics.key_placement(spark, odd, TopicWriter(path=f"{scratch}/log")).collect()}
    counts = {r.topic: r.part_count for r in spark.read.parquet(f"{odd}/topic_layout.parquet").collect()}
    requests = {r.request_id: r for r in spark.read.parquet(f"{odd}/outbox.parquet").collect()}
    assert placed
    for number, row in placed.items():
        request = requests[number]
        want = request.part_no
        if want is None and request.msg_key is not None:
            want = _murmur2(request.msg_key.encode()) % 2**31 % counts[request.topic]
        assert (row.topic, row.part_no) == (request.topic, want)
    log = spark.read.parquet(f"{scratch}/log")
    assert log.count() == len(placed)
    wrong = log.where(F.col("msg_key").isNotNull()).groupBy("topic", "part_no").count().collect()
    sent = {(r.topic, r.part_no) for r in placed.values()}
    assert all((r.topic, r.part_no) in sent for r in wrong)


def test_records_keep_their_order_and_content_in_more_partitions(spark, odd, scratch):
    moves = topics.topic_repartition_job(spark, odd, out_dir=f"{scratch}/run").collect()
    records = spark.read.parquet(f"{odd}/topic_records.parquet").where("topic = 'sensor-readings'")
    old = {(r.part_no, r.log_offset): (r.msg_key, r.msg_value, r.produced_at) for r in records.collect()}
    new = {(r.part_no, r.log_offset): (r.msg_key, r.msg_value, r.produced_at) for r in spark.read.parquet(f"{scratch}/run/log").collect()}
    assert len(moves) == len(old) == len(new)
    offsets, last = {}, {}
    for move in sorted(moves, key=lambda m: (m.part_no, m.new_offset)):
        key = old[move.old_part, move.old_offset][0]
        assert new[move.part_no, move.new_offset] == old[move.old_part, move.old_offset]
        assert move.part_no == (move.old_part % 12 if key is None else _murmur2(bytes(key)) % 2**31 % 12)
        assert move.new_offset == offsets.get(move.part_no, 0)
        assert move.old_offset > last.get((move.part_no, move.old_part), -1)
        offsets[move.part_no] = move.new_offset + 1
        last[move.part_no, move.old_part] = move.old_offset


def test_a_key_is_hashed_once(spark):
    rows = spark.range(1).select(murmur2(F.col("id").cast("string")).alias("h"))
    # Two conversions: whole words and the rest.
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("conv(") == 2
