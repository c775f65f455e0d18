"""Stored layers follow their input files; a CSV export has a single header line."""

import glob

from pyspark.sql import functions as F

from qualcube.plans import service_requests as sr
from qualcube.plans.inputs import silver_offices
from qualcube.plans.stored import input_version, stored
from qualcube.sources.layers import export_csv, read_csv_export


def test_layer_is_rebuilt_when_a_file_is_replaced_in_place(spark, tmp_path):
    build = lambda: spark.read.parquet(f"{tmp_path}/t.parquet").select((F.col("id") * 2).alias("x"))
    spark.range(3).toPandas().to_parquet(f"{tmp_path}/t.parquet")
    before = input_version(spark, str(tmp_path), "t")
    assert stored(spark, str(tmp_path), "doubled", ("t",), build).count() == 3
    spark.range(5).toPandas().to_parquet(f"{tmp_path}/t.parquet")
    assert input_version(spark, str(tmp_path), "t") != before
    assert stored(spark, str(tmp_path), "doubled", ("t",), build).count() == 5


def test_replaced_office_directory_is_noticed(spark, tmp_path):
    office = lambda i: (f"OF-{i:04}", f"Office {i}", "agua", "044210330", "a@b.example")
    write = lambda n: spark.createDataFrame([office(i) for i in range(n)], list(sr.OFFICE_COLUMNS)).toPandas().to_parquet(f"{tmp_path}/offices.parquet")
    write(2)
    assert silver_offices(spark, str(tmp_path)).count() == 2
    write(3)
    assert {r.office_id for r in silver_offices(spark, str(tmp_path)).collect()} == {"OF-0000", "OF-0001", "OF-0002"}


def test_export_has_one_header_line_first(spark, tmp_path):
    df = spark.createDataFrame([(i, 'a "b", c' if i % 2 else None, i / 2) for i in range(20)], "n int, s string, d double").repartition(4)
    path = export_csv(df, f"{tmp_path}/out")
    parts = [open(f).read().splitlines() for f in sorted(glob.glob(f"{path}/part-*"))]
    assert len(parts) > 2 and parts[0] == ["n,s,d"] and all("n,s,d" not in p for p in parts[1:])
    assert sorted(read_csv_export(spark, path, df.schema).collect(), key=lambda r: r.n) == sorted(df.collect(), key=lambda r: r.n)
