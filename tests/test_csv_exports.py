"""CSV exports land without loss. All text here is made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerscope.plans import etl
from ledgerscope.sources.schemas import SCHEMAS
from ledgerscope.sources.tables import write_csv
from tests.conftest import rows

ODD_TEXT = ["plain", 'say "hi", all', "two\nlines", "end\r\nof, line", '"', "\\", 'a\\"b', " \tpadded\n ", "", "  \n", None, "#no comment", ",", "ü,\n\nü"]


def table(spark, name, texts):
    """Rows of a table's schema whose text columns hold ``texts`` and whose numbers differ by row, some of them null."""
    out = []
    for i, text in enumerate(texts):
        values = {"string": text, "boolean": i % 2 == 0, "double": i / 3}
        out.append([values.get(f.dataType.simpleString(), None if (i + j) % 5 == 0 else i * 10**j % 2**31)
                    for j, f in enumerate(SCHEMAS[name].fields)])
    return spark.createDataFrame(out, SCHEMAS[name])


def test_landed_tables_equal_their_exports(spark, tmp_path):
    source, output = str(tmp_path / "csv"), str(tmp_path / "landed")
    for texts in (["first run"], ODD_TEXT + ODD_TEXT[:3]):  # the second run replaces the first
        tables = {name: table(spark, name, texts if name != "cycle_export" else []) for name in etl.CSV_EXPORTS}
        tables["transaction_ops"] = tables["transaction_ops"].withColumn("ts", F.lit(" 2020-02-03 04:05:06"))
        for name, df in tables.items():
            write_csv(df, f"{source}/{name}.csv", header=name != "transaction_ops")
        totals = {(r.table_name, r.column_name): r[2:] for r in etl.land_csv_exports(spark, source, output).collect()}
    assert len(totals) == sum(len(df.columns) for df in tables.values())
    for name, df in tables.items():
        landed = spark.read.parquet(f"{output}/{name}.parquet")
        stripped = [tuple((v.strip(" \t\r\n") or None) if isinstance(v, str) else v for v in r) for r in df.collect()]
        if name == "transaction_ops":
            assert {str(r.ts) for r in landed.collect()} == {"2020-02-03 04:05:06"}
            at = df.columns.index("ts")
            stripped, landed = [r[:at] + r[at + 1 :] for r in stripped], landed.drop("ts")
        assert rows(landed, digits=12) == sorted(
            [tuple(round(v, 12) if isinstance(v, float) else v for v in r) for r in stripped],
            key=lambda t: tuple((x is None, x) for x in t))
        for i, column in enumerate(landed.columns):
            filled = [r[i] for r in stripped if r[i] is not None]
            whole = landed.schema[column].dataType.simpleString() in ("int", "bigint")
            assert totals[name, column] == (len(stripped), len(filled), sum(filled) if whole and filled else None)
