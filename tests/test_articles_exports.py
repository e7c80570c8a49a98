"""Article links and categories, and rule-hit exports in three layouts, against DuckDB and on
small made-up rows."""

from __future__ import annotations

import os

import pytest

from quarry.plans import exports


def test_exported_files(spark, scratch):
    # Made up for the test: one file per layout, with malformed lines.
    files = {"a.dat": ("package_nameΔchannel_idΔruleΔhits\npΔΔ\"rΔ1\npΔcΔr\n", "utf-8"),
             "b.tsv": ("package_name\tchannel_id\trule\thits\np\t竹\tr\t2\n", "utf-8"),
             "c.csv": ('"p","a,b","say ""hi""","3"\n\n竹,c,r,x\np,"c,r,4\np,"c"d,r,5\np,c,r,6\n', "gbk")}
    folder = os.path.join(scratch, "in")
    os.mkdir(folder)
    for name, (text, encoding) in files.items():
        with open(os.path.join(folder, name), "w", encoding=encoding) as out:
            out.write(text)
    exports.run_load_rule_exports(spark, folder, scratch)
    hits = {tuple(r)[1:] for r in spark.read.parquet(os.path.join(scratch, "rule_hits")).collect()}
    assert hits == {("a.dat", "p", None, '"r', 1), ("b.tsv", "p", "竹", "r", 2), ("c.csv", "p", "a,b", 'say "hi"', 3),
                    ("c.csv", "p", "c", "r", 6)}
    bad = {(r["file_name"], r["line_no"], r["reason"]) for r in
           spark.read.parquet(os.path.join(scratch, "rule_hits_quarantine")).collect()}
    assert bad == {("a.dat", 3, "field count"), ("c.csv", 3, "hits are no whole number"), ("c.csv", 4, "unclosed quote"),
                   ("c.csv", 5, "unclosed quote")}


def test_first_field_may_be_empty(spark):
    lines = [(1, "a.csv", 1, ",c1,r,5"), (2, "a.csv", 2, '"",,r,7'), (3, "a.csv", 3, ",,,"), (4, "a.csv", 4, '"p ""q"", x",c,r,1')]
    hits, bad = exports.parse_exports(spark.createDataFrame(lines, "line_id long, file_name string, line_no int, line string"))
    assert {tuple(r)[2:] for r in hits.collect()} == {(None, None, "r", 7), (None, "c1", "r", 5), ('p "q", x', "c", "r", 1)}
    assert [r.line_no for r in bad.collect()] == [3]
