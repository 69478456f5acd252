"""Streams of many small cohort files. All rows are made up for the test."""

from pyspark.sql import types as T

from cohortlens.streaming import ingest


def test_many_small_files_share_a_micro_batch(spark, tmp_path):
    header = ["Organisme", "AnneePrediction", "Precision", "Fiche"]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    for k in range(1001):
        (incoming / f"ERE4P_{k}_2020_0_raw.csv").write_text(f"{','.join(header)}\n{k},2020,0,001\n")
    progress = str(tmp_path / "progress")
    ingest.run_incoming_ingest(spark, str(incoming), str(tmp_path / "ck"), str(tmp_path / "raw"), progress, schema)
    assert spark.read.parquet(progress).select(ingest.BATCH).distinct().count() == 1
    assert ingest.ingested_files(spark, progress).where("n_rows = 1").count() == 1001
