"""JSON files of records, cut at record ends so that several tasks read one file."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import types as T

from clientela.sources import read_json_records

SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("note", T.StringType()), T.StructField("minutes", T.LongType()),
    T.StructField("at", T.TimestampNTZType()), T.StructField("ok", T.BooleanType()),
])


def records(count, seed=1):
    """Made-up records whose texts hold everything that could be taken for the end of one."""
    draw = random.Random(seed)
    marks = ["}", "{", '"', "\\", "\n", ",", "]", "é", "😀", " ", '\\"}', "},{", "NaN", "007"]
    for i in range(count):
        row = {"id": f"{i:04d}", "note": "".join(draw.choice(marks) for _ in range(draw.randint(0, 30))), "minutes": draw.choice([None, i])}
        yield row if i % 3 else {"id": row["id"], "other": "x"}


def rows(found):
    return sorted((r.id, r.note, r.minutes) for r in found.collect())


def plain(values):
    return sorted((v["id"], v.get("note"), v.get("minutes")) for v in values)


@pytest.mark.parametrize("width", [None, 2])
def test_one_file_is_read_by_several_tasks(spark, scratch_dir, width):
    values = list(records(3000))
    with open(f"{scratch_dir}/all.json", "w", encoding="utf-8") as f:
        json.dump(values, f, ensure_ascii=False, indent=width)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7001")
    try:
        found = read_json_records(spark, scratch_dir, SCHEMA)
        assert found.rdd.getNumPartitions() > 10
        assert sorted(map(str, rows(found))) == sorted(map(str, plain(values)))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_a_text_longer_than_a_range_is_joined_again(spark, scratch_dir):
    values = [{"id": "a", "note": "}x" * 3000}, {"id": "b", "note": "}"}, {"id": "c", "note": "y}" * 2000}]
    for name in ("1", "2"):
        with open(f"{scratch_dir}/{name}.json", "w", encoding="utf-8") as f:
            json.dump(values, f)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        assert sorted(map(str, rows(read_json_records(spark, scratch_dir, SCHEMA)))) == sorted(map(str, plain(values * 2)))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_types_and_empty_arrays(spark, scratch_dir):
    texts = ["[]", "", "[\n]", '[{"id": 7, "minutes": 12, "at": "2025-03-01T10:00:00.123456", "ok": true}, {}]', '{"id": "x"}\n{"id": null}\n']
    for i, text in enumerate(texts):
        with open(f"{scratch_dir}/{i}.json", "w", encoding="utf-8") as f:
            f.write(text)
    found = {str(tuple(r)) for r in read_json_records(spark, scratch_dir, SCHEMA).collect()}
    assert found == {
        "('7', None, 12, datetime.datetime(2025, 3, 1, 10, 0, 0, 123456), True)", "(None, None, None, None, None)", "('x', None, None, None, None)",
    }
