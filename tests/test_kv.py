from __future__ import annotations

import json
import os
import uuid

from eventide.sinks.kv import ChangeLogStore, upsert, write_with_client


class FileClient:
    """A made-up key-value client for the test: each task appends its SETs to its own file."""

    def __init__(self, folder: str):
        self.path = os.path.join(folder, f"{uuid.uuid4().hex}.jsonl")
        self.pending: list[tuple[str, str]] = []

    def pipeline(self):
        return self

    def set(self, key: str, value: str) -> None:
        self.pending.append((key, value))

    def execute(self) -> None:
        with open(self.path, "a", encoding="utf-8") as out:
            for key, value in self.pending:
                out.write(json.dumps([key, value]) + "\n")
        self.pending = []


def _sets(folder: str) -> dict[str, str]:
    found = {}
    for name in os.listdir(folder):
        with open(os.path.join(folder, name), encoding="utf-8") as src:
            for line in src:
                key, value = json.loads(line)
                found[key] = value
    return found


def test_client_writer_sets_every_key_from_executors(spark, scratch):
    folder = os.path.join(scratch, "store")
    os.makedirs(folder)
    updates = spark.createDataFrame(
        [(f"k{i}", str(i)) for i in range(1200)] + [("", "7"), ("Oak", "3"), ("oak", "4")],
        "kv_key string, kv_value string",
    ).repartition(5)
    write_with_client(updates, lambda: FileClient(folder), batch_size=100)
    got = _sets(folder)
    assert len(got) == 1203 and got[""] == "7" and got["Oak"] == "3" and got["oak"] == "4"


def test_change_log_replay_is_idempotent(spark, scratch):
    base = spark.createDataFrame([("a", "1"), ("b", " 42"), ("", "0042")], "kv_key string, kv_value string")
    store = ChangeLogStore(spark, base, os.path.join(scratch, "changes"))
    first = spark.createDataFrame([("a", "5"), ("c", "2")], "kv_key string, kv_value string")
    second = spark.createDataFrame([("c", "9")], "kv_key string, kv_value string")
    store.apply(first, 0)
    store.apply(second, 1)
    store.apply(second, 1)
    assert dict(store.read().collect()) == {"a": "5", "b": " 42", "": "0042", "c": "9"}
    assert dict(upsert(base, first).collect()) == {"a": "5", "b": " 42", "": "0042", "c": "2"}
