"""Reading delimited files once, also where a part of a file begins inside quotes. All rows are made up for the test."""

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.sources import csv as C


def test_parts_of_a_file_are_counted_over_their_borders(spark):
    lines = [("a,b", 0), ("1,\"x", 0), ("", 0), ("y", 9), ("z\",", 9), ("2,\"\"\"q\"\"\"", 9), ("", 9), ("3,c", 20)]
    table = spark.createDataFrame([(v, "f", "f", at) for v, at in lines] + [("a,b", "g", "g", 0), ("4,d", "g", "g", 0)],
                                  "value string, _file_name string, _file_path string, _block_start long").coalesce(1)
    got = {(r._file_path, r.record_no): r.value for r in C.records(table).collect()}
    assert got == {("f", 0): "a,b", ("f", 1): "1,\"x\n\ny\nz\",", ("f", 2): "2,\"\"\"q\"\"\"", ("f", 3): "3,c", ("g", 0): "a,b", ("g", 1): "4,d"}


def test_later_steps_do_not_read_the_files_again(spark, tmp_path):
    (tmp_path / "f.csv").write_text("n,t\n1,x\n 2.0 ,\"a,b\"\nz,\n")
    rows = C.records(C.read_lines(spark, str(tmp_path)))
    assert rows.inputFiles() and not [f for f in rows.inputFiles() if f.endswith(".csv")]
    schema = T.StructType([T.StructField("t", T.StringType()), T.StructField("n", T.LongType())])
    typed = C.typed_rows(rows, C.file_headers(rows), schema).orderBy("record_no")
    assert [tuple(r) for r in typed.select("t", "n", "_reason", F.col("_record")).collect()] == [
        ("x", 1, None, None), ("a,b", 2, None, None), (None, None, "n is not a bigint: z", "z,")]


def test_files_are_found_and_counted_in_tasks(spark, tmp_path, monkeypatch):
    """The same counts from tasks, from Spark's reader and for large files; Spark's reader isn't asked for small ones."""
    texts = {"a/ERE4P_1_2020_0_raw.csv": "a,b\n1,\"x\n\ny\"\n\r\n2,\"\"\"q\"\"\"", "a/deep er/ERE4P_1_2020_0_raw.csv": "a\r\n1\r\n\r\n2\r\n",
             "ERE6P_m_x_2_2020_1_prediction.csv": "a\n", "ERE4P_3_2020_1_raw.csv": "", "ERE4P_4_2020_1_raw.csv": "a\n\"1\n2\n",
             "_hidden/ERE4P_5_2020_0_raw.csv": "a\n1\n", "a/ERE4P_summary_2020.csv": "a\n1\n"}
    for name, text in texts.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    expected = [("ERE4P_1_2020_0_raw.csv", 2), ("ERE4P_1_2020_0_raw.csv", 2), ("ERE4P_4_2020_1_raw.csv", 1), ("ERE6P_m_x_2_2020_1_prediction.csv", 0)]
    counts = lambda: sorted(map(tuple, C.count_data_records(spark, str(tmp_path)).select("file_name", "n_rows").collect()))
    with monkeypatch.context() as m:
        m.setattr(C, "read_lines", None)
        m.setattr(C, "list_files", None)
        assert counts() == expected
    with monkeypatch.context() as m:
        m.setattr(C, "WHOLE_FILE", 10)
        assert counts() == expected
    monkeypatch.setattr(C.folders, "open_in_tasks", lambda *_: None)
    assert counts() == expected


def test_records_are_split_in_batches_as_in_columns(spark):
    texts = ["a,b", "x,\"y,\"\"z\"\"\",\"q\"w,\"\"", "", "\"a\n,b\",", ",,"]
    rows = spark.createDataFrame([(t,) for t in texts], "value string").coalesce(1)
    assert C._split(pa.array(texts)).to_pylist() == [r[0] for r in rows.select(C.fields_of(F.col("value"))).collect()]
