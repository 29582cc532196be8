"""Raw-file readers on small made-up files, including awkward rows."""

from __future__ import annotations

from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from marquee.sources import delimited, stores


def _write(path, name: str, data: bytes) -> str:
    path.mkdir(parents=True, exist_ok=True)
    (path / name).write_bytes(data)
    return str(path)


def test_latin1_catalog(spark, tmp_path):
    # Made-up catalog lines encoded as ISO-8859-1, one with an extra '|' and one with an empty title.
    data = "1|Café Nörd (1994)|1994-01-01|drama\n2|Pipe | inside|x|\n3||2000-01-01|\n4|Trailing  |1|\n"
    df = delimited.read_catalog_latin1(spark, _write(tmp_path / "c", "items.txt", data.encode("latin-1")))
    got = dict((r[0], r[1]) for r in df.collect())
    assert got == {1: "Café Nörd (1994)", 2: "Pipe ", 3: None, 4: "Trailing  "}


def test_tab_and_double_colon_ratings(spark, tmp_path):
    tab = "1\t10\t4\t900\n2\t11\t\t901\n3\t12\tx\t902\n"
    df = delimited.read_ratings_tab(spark, _write(tmp_path / "t", "r.tsv", tab.encode()))
    assert sorted(tuple(r) for r in df.collect()) == [(1, 10, 4, 900), (2, 11, None, 901), (3, 12, None, 902)]
    colon = "1::10::4::900\n2::11::::901\n3::12::5\n"
    df = delimited.read_ratings_double_colon(spark, _write(tmp_path / "d", "r.dat", colon.encode()))
    assert sorted(tuple(r) for r in df.collect()) == [(1, 10, 4.0), (2, 11, None), (3, 12, 5.0)]


def test_purchases_are_exact_decimals(spark, tmp_path):
    data = "1,5,12.50\n1,6,-3.20\n2,5,\n"
    df = delimited.read_purchases(spark, _write(tmp_path / "p", "o.csv", data.encode()))
    assert sorted(tuple(r) for r in df.collect()) == [(1, 5, Decimal("12.50")), (1, 6, Decimal("-3.20")), (2, 5, None)]


def test_header_csv_infers_types(spark, tmp_path):
    data = "person_id,name,age,friends\n0,Ada,19,120\n1,Bo,,3\n"
    df = delimited.read_csv_with_header(spark, _write(tmp_path / "h", "p.csv", data.encode()), delimited.PERSONS_SCHEMA)
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["bigint", "string", "int", "int"]
    assert sorted(tuple(r) for r in df.collect()) == [(0, "Ada", 19, 120), (1, "Bo", None, 3)]


def test_snapshots_replace_without_deleting(spark, tmp_path):
    dest = str(tmp_path / "copy")
    stores.publish_snapshot(spark.createDataFrame([(1,)], "x int"), dest)
    stores.publish_snapshot(spark.createDataFrame([(2,)], "x int"), dest)
    assert [r[0] for r in stores.read_latest_snapshot(spark, dest).collect()] == [2]
    assert len(list((tmp_path / "copy").glob("snapshot=*"))) == 2


def test_newest_finished_snapshot_counts(spark, tmp_path):
    dest = str(tmp_path / "export")
    assert stores.latest_snapshot_path(dest) is None
    with pytest.raises(FileNotFoundError):
        stores.read_latest_snapshot(spark, dest)
    rows = spark.createDataFrame([(1,)], "x int")
    stores.publish_snapshot(rows, dest)
    stores.publish_snapshot(rows.limit(0), dest)
    assert stores.read_latest_snapshot(spark, dest).count() == 0
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{dest}/snapshot=9unfinished")
    assert stores.read_latest_snapshot(spark, dest).count() == 0
    with pytest.raises(Exception, match="nosuchstore"):
        stores.latest_snapshot_path("nosuchstore://bucket/export")
