"""Column files, LibSVM, lookups and saved models: exact round trips."""

from __future__ import annotations

import pytest
from rentsignal.operators import model as mdl
from rentsignal.sources.artifacts import import_text_lookup, write_text_lookup
from rentsignal.sources.libsvm import read_libsvm, read_libsvm_lines, write_libsvm
from rentsignal.sources.tables import RENTALS_SCHEMA, SchemaMismatch, conform


def _slot_rows(spark):
    base = {c: 0.0 for c in mdl.SLOT_COLUMNS}
    rows = []
    for i, label in enumerate([2.0, 0.0, 1.0, 0.0]):
        values = dict(base, neighborhood=float(i), price=1000.0 + i, listing_id=7.000000131e9)
        rows.append((f"r{i}", label, *[values[c] for c in mdl.SLOT_COLUMNS]))
    schema = "row_id string, label double, " + ", ".join(f"{c} double" for c in mdl.SLOT_COLUMNS)
    return spark.createDataFrame(rows, schema)


def test_libsvm_roundtrip_keeps_width(spark, tmp_path):
    df = _slot_rows(spark)
    path = str(tmp_path / "svm")
    write_libsvm(df, path, order=["label", "row_id"])
    lines = read_libsvm_lines(spark, path).collect()
    assert [r["label"] for r in lines] == [0.0, 0.0, 1.0, 2.0]
    for r in lines:
        assert r["indices"] == sorted(r["indices"]) and len(r["indices"]) == len(r["values"])
        assert all(v != 0.0 for v in r["values"])
    back = read_libsvm(spark, path).collect()
    assert all(len(r["features"]) == mdl.WIDTH for r in back)
    want = sorted((r["label"], tuple(r[c] for c in mdl.SLOT_COLUMNS)) for r in df.collect())
    assert sorted((r["label"], tuple(r["features"])) for r in back) == want


def test_libsvm_reader_accepts_explicit_zeros(spark, tmp_path):
    path = tmp_path / "explicit"
    path.mkdir()
    (path / "part-00000").write_text("1.0 1:0.0 3:2.5\n0.0\n")
    rows = read_libsvm(spark, str(path)).collect()
    assert rows[0]["features"][:3] == [0.0, 0.0, 2.5] and len(rows[0]["features"]) == mdl.WIDTH
    assert rows[1]["features"] == [0.0] * mdl.WIDTH


def test_text_lookups_keep_awkward_keys(spark, tmp_path):
    table = spark.createDataFrame([("a,b", 0.5), ("(x)", 2.0), ("0", 1.0 / 3.0), ("plain", 0.0001)], "entity_id string, value double")
    path = str(tmp_path / "lookup")
    write_text_lookup(table, "entity_id", "value", path)
    text = sorted(r[0] for r in spark.read.text(path).collect())
    assert "(a,b,0.5)" in text and "(plain,0.0001)" in text
    back = {r["entity_id"]: r["value"] for r in import_text_lookup(spark, path).collect()}
    assert back == {"a,b": 0.5, "(x)": 2.0, "0": pytest.approx(1.0 / 3.0, abs=1e-15), "plain": 0.0001}


def test_malformed_text_lookup_line_fails(spark, tmp_path):
    path = tmp_path / "bad"
    path.mkdir()
    (path / "part-00000").write_text("(a,1.0)\nb,2.0\n")
    with pytest.raises(Exception, match="malformed lookup line"):
        import_text_lookup(spark, str(path)).collect()


def test_declared_types_are_enforced(spark):
    bad = spark.createDataFrame([("1", "x")], "row_id string, price string")
    with pytest.raises(SchemaMismatch):
        conform(bad, RENTALS_SCHEMA)


def test_alignment_equals_ingest(spark, data_root):
    from oracle_helpers import spark_rows
    from rentsignal.plans import io_queries as io

    data_dir = f"{data_root}/sf0.01"
    assert spark_rows(io.run_align_columns(spark, data_dir)) == spark_rows(io.run_ingest_column_files(spark, data_dir))


def test_text_lookups_keep_small_and_long_values(spark, tmp_path):
    values = [1 / 3000, 1e-30, 2 / 3, 1.5, 0.0, 123456.789]
    df = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "entity_id string, value double")
    write_text_lookup(df, "entity_id", "value", str(tmp_path / "t"))
    back = import_text_lookup(spark, str(tmp_path / "t"))
    assert [r["value"] for r in back.orderBy("entity_id").collect()] == values
