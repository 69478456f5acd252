"""Delimited files as ordinary tools write them: quotes, commas and line breaks in fields, differing headers, wrong records."""

import csv
import io
import random

from pyspark.sql import types as T

from cohortlens import schemas as S
from cohortlens.plans import storage
from cohortlens.sources import csv as C

NAMES = ["Organisme", "AnneePrediction", "Precision", "Fiche", "GroupeRepere", "Age30Septembre"]
SCHEMA = T.StructType([*[T.StructField(n, T.StringType()) for n in NAMES[:5]], T.StructField("Age30Septembre", T.LongType())])
#: Values made up for the test.
GROUPS = ['a "b", c', "two\nlines", "two\r\nlines, and \"\"", '"', '""', "\n", " spaced ", "plain", ",", "é\n\n\"x\"\n", None]


def written(rows, order, line_end="\r\n", quoting=csv.QUOTE_MINIMAL):
    out = io.StringIO(newline="")
    w = csv.writer(out, lineterminator=line_end, quoting=quoting)
    w.writerow(order)
    w.writerows([[row[NAMES.index(c)] for c in order] for row in rows])
    return out.getvalue()


def test_files_of_the_csv_module_come_back_unchanged(spark, tmp_path):
    expected = []
    for k, (end, quoting) in enumerate([("\r\n", csv.QUOTE_MINIMAL), ("\n", csv.QUOTE_ALL), ("\n", csv.QUOTE_MINIMAL)]):
        rows = [("1", "2020", str(k), f"{n:03}", g, n) for n, g in enumerate(GROUPS * 3)]
        expected += rows
        order = random.Random(k).sample(NAMES, len(NAMES))
        (tmp_path / f"ERE4P_1_2020_{k}_raw.csv").write_bytes(written(rows, order, end, quoting).encode())
    got = C.read_typed_csv(spark, str(tmp_path), SCHEMA).where("NOT _rejected").select(*NAMES).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected))


def test_large_files_are_read_in_parts(spark, tmp_path):
    rows = [("1", "2020", "0", f"{n:04}", GROUPS[n % len(GROUPS)], n) for n in range(2000)]
    (tmp_path / "ERE4P_1_2020_0_raw.csv").write_bytes(written(rows, NAMES).encode())
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for k in before:
            spark.conf.set(k, "1000")
        lines = C.read_lines(spark, str(tmp_path))
        assert lines.select("_block_start").distinct().count() > 20
        got = C.read_typed_csv(spark, str(tmp_path), SCHEMA).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted((r.record_no, r.GroupeRepere, r.Age30Septembre) for r in got if r.GroupeRepere) == [
        (n + 1, r[4], n) for n, r in enumerate(rows) if r[4]]
    assert len(got) == 2000 and not any(r._rejected for r in got)


def test_latest_delivery_counts_and_wrong_records_are_set_aside(spark, tmp_path):
    header = "Organisme,Fiche,Remarque,ResultatFinal3eLire,Age30Septembre"
    files = [
        (1, "a.csv", 1, f"{header}\n1,001,old,1,9\n"),
        (2, "a.csv", 2, f"{header}\r\n1,001,\"x\ny\",50.5,9\r\n\r\n1,002,,absent,9\r\n1,003,,\"72,5\",9\r\n1,004,,1e1,9 ans\r\n1,005,,,\r\n1,006,\r\n1,007,,,,,\r\n1,\" 008\",,5,-1"),
        (3, "a.csv", 2, f"{header}\n9,900,later id,1,9.0\n1,901,,-1.5,99999999999999999999\n1,902,, 5,\n1,903,,7,7\n"),
        (5, "b.csv", 1, "﻿Fiche,Organisme\n01,2\n\n"), (6, "c.csv", 1, ""), (7, "d.csv", 1, header),
    ]
    rows = spark.createDataFrame([(i, n, c) for i, n, _, c in files], "delivery_id long, file_name string, content string")
    times = spark.createDataFrame([(i, t) for i, _, t, _ in files], "delivery_id long, t long").selectExpr("delivery_id", "timestamp_seconds(t) AS received_at")

    def loaded(keep, name):
        folder = tmp_path / name
        rows.join(times, "delivery_id").where(keep).write.parquet(str(folder / "cohort_files.parquet"))
        out = storage.load_delivered_files(spark, str(folder), str(folder / "out"))
        assert out.columns == ["file_name", "record_no", *S.GRADE4_SCHEMA.fieldNames()]
        accepted = sorted((r.file_name, r.record_no, r.Fiche, r.ResultatFinal3eLire, r.Age30Septembre) for r in out.collect())
        aside = spark.read.parquet(str(folder / "out")).where("rejected = 'true'")
        return accepted, sorted((r.record_no, r.reason) for r in aside.collect())

    empty = tmp_path / "empty"
    rows.join(times, "delivery_id").where("delivery_id > 5").write.parquet(str(empty / "cohort_files.parquet"))
    assert storage.load_delivered_files(spark, str(empty)).isEmpty()
    assert loaded("true", "all") == ([("a.csv", 4, "903", 7.0, 7), ("b.csv", 1, "01", None, None)], [
        (1, "Age30Septembre is not a bigint: 9.0"), (2, "Age30Septembre is not a bigint: 99999999999999999999"), (3, "ResultatFinal3eLire is not a double:  5")])
    accepted, aside = loaded("delivery_id <= 2", "earlier")
    assert accepted == [("a.csv", 1, "001", 50.5, 9), ("a.csv", 5, "005", None, None), ("a.csv", 8, " 008", 5.0, -1)]
    assert aside == [(2, "ResultatFinal3eLire is not a double: absent"), (3, "ResultatFinal3eLire is not a double: 72,5"),
                     (4, "Age30Septembre is not a bigint: 9 ans"), (6, "3 fields, the header has 5"), (7, "7 fields, the header has 5")]
