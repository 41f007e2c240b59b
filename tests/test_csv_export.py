"""Order exports landed as CSV: separator detection, untidy headers, explicit schema."""

from __future__ import annotations

import gzip
import io
import random
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

from clientela.plans import orders
from clientela.sources import csv_rows, read_csv_export, read_export, schemas

from .helpers import spark_rows


def write_csv(df, path, sep, rename):
    out = df.select(*[F.col(c).alias(rename.get(c, c)) for c in df.columns])
    (out.coalesce(2).write.option("header", True).option("sep", sep).option("escape", '"').option("quoteAll", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def test_csv_landing_reads_like_the_table(spark, data_root, scratch_dir):
    raw = spark.read.parquet(f"{data_root}/odd/raw_orders.parquet").withColumn(
        "receivedAt", F.date_format("receivedAt", "yyyy-MM-dd HH:mm:ss.SSSSSS")
    )
    want = orders.clean_order_feed(spark.read.parquet(f"{data_root}/odd/raw_orders.parquet"))
    untidy = {"createdAt": " CreatedAt", "salesChannel": "SALESCHANNEL ", "totalAmount": "TotalAmount"}
    for sep, name in ((";", "semi"), (",", "comma")):
        path = f"{scratch_dir}/{name}"
        write_csv(raw, path, sep, untidy)
        got = orders.clean_order_feed(read_csv_export(spark, path, schemas.RAW_ORDERS))
        assert spark_rows(orders.clean_order_feed_from_csv(spark, path), want.columns) == spark_rows(got, want.columns)
        assert spark_rows(got, want.columns) == spark_rows(want, want.columns)


def test_files_of_one_folder_differ(spark, scratch_dir):
    # Made-up exports with different separators, column orders and line ends.
    texts = [
        'ID ;customer;extrainfo;createdAt\r\n007;c1;"a;b\nsays ""hi""";01/02/2024\r\n;" c2 ";"";NaN\r\n',
        "\ufeffcustomer, id,other\nc3,8,x\nc4\n",
        "id;customer\n",
        "",
    ]
    for i, text in enumerate(texts):
        with open(f"{scratch_dir}/{i}.csv", "w", newline="", encoding="utf-8") as f:
            f.write(text)
    got = read_csv_export(spark, scratch_dir, schemas.RAW_ORDERS).select("id", "customer", "extraInfo", "createdAt")
    assert {tuple(r) for r in got.collect()} == {
        ("007", "c1", 'a;b\nsays "hi"', "01/02/2024"), (None, " c2 ", None, "NaN"), ("8", "c3", None, None), (None, "c4", None, None),
    }
    assert [*csv_rows("a,b\n1,2\n", ["b", "A "])] == [("2", "1")]


def test_files_are_streamed_and_read_like_texts(spark, scratch_dir):
    # Made-up fields with separators, quotes, blanks and line breaks; line ends are mixed.
    draw, texts = random.Random(8), []
    for i, first in enumerate(("\n", "\r\n", "\r\n\r\n")):
        fields = ["", "a", " b ", "7", '"x;y"', '"say ""hi"""', '"two\nlines"', '"two\r\nlines"', '""', "é", "#"]
        lines = [";".join(draw.choice(fields) for _ in range(draw.randint(2, 5))) for _ in range(300)]
        ends = ["\n", "\r\n"] if i < 2 else ["\r\n"]
        texts.append("id;customer;extraInfo;city" + first + "".join(line + draw.choice(ends) for line in lines))
        with open(f"{scratch_dir}/{i} [x].csv", "w", newline="", encoding="utf-8") as f:
            f.write(texts[-1])
    with gzip.open(f"{scratch_dir}/3.csv.gz", "wt", newline="", encoding="utf-8") as f:
        f.write(texts[0])
    names = ["id", "customer", "extraInfo", "city"]
    table = read_csv_export(spark, scratch_dir, schemas.RAW_ORDERS).select(*names)
    want = Counter(row for text in [*texts, texts[0]] for row in csv_rows(text, names))
    assert Counter(map(tuple, table.collect())) == want
    assert table.count() == want.total()
    # No file is held as one value: the lines are streamed.
    plan = table._jdf.queryExecution().executedPlan().toString()
    assert "FileScan text" in plan and "binaryFile" not in plan and "wholetext" not in plan
    # Several tasks share one file, wherever the cuts fall.
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in ("499", "1000"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            shared = read_csv_export(spark, f"{scratch_dir}/1 \\[x\\].csv", schemas.RAW_ORDERS).select(*names)
            assert shared.rdd.getNumPartitions() > 5
            assert Counter(map(tuple, shared.collect())) == Counter(csv_rows(texts[1], names))
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_line_ends_without_line_feeds_and_empty_lines_first(spark, scratch_dir):
    # Made-up exports; quoted notes of the third are longer than what one task reads.
    texts = ["id,city\r1,a\r2,b\r", "\n\r\nid;city\r\n3;c\r\n", "id,city\n4,\"" + "x\ny," * 400 + "\"\n5,e\n"]
    for i, text in enumerate(texts):
        with open(f"{scratch_dir}/{i}.csv", "w", newline="", encoding="utf-8") as f:
            f.write(text)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        got = {r.id: r.city for r in read_csv_export(spark, scratch_dir, schemas.RAW_ORDERS).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == {"1": "a", "2": "b", "3": "c", "4": "x\ny," * 400, "5": "e"}


def test_landed_csv_files_give_every_record(spark, data_root):
    files = read_export(spark, f"{data_root}/sf0.01", "raw_orders_csv")
    got = orders.run_csv_order_export(spark, f"{data_root}/sf0.01").toPandas()
    want = 0
    for row in files.collect():
        sep = ";" if ";" in row.content.split("\n")[0] else ","
        table = pd.read_csv(io.StringIO(row.content), sep=sep, dtype=str, keep_default_na=False).rename(columns=lambda c: c.strip().lower())
        own = got[got["source_file"] == row.source_file]
        want += len(table)
        for name in ("id", "extraInfo", "totalAmount", "city"):
            assert sorted(own[name].fillna("")) == sorted(table[name.lower()])
    assert len(got) == want


def test_validated_feed_splits_every_row(spark, data_root, scratch_dir):
    folder = f"{data_root}/odd"
    orders.write_validated_feed(spark, folder, f"{scratch_dir}/quarantine", f"{scratch_dir}/usable")
    q = spark.read.parquet(f"{scratch_dir}/quarantine")
    u = spark.read.parquet(f"{scratch_dir}/usable")
    raw = spark.read.parquet(f"{folder}/raw_orders.parquet")
    assert q.count() + u.count() == raw.count()
    assert u.columns == raw.columns and q.where(F.size("reasons") == 0).count() == 0
