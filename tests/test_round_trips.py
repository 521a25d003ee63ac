"""Writers checked by reading back what they wrote, in fresh folders."""

import os
import tempfile

from pyspark.sql import functions as F

from basketry.operators.mining import son_mine
from basketry.plans.report import read_itemset_table, report_lines, write_itemset_table, write_report_file
from basketry.sources.till import export_pairs_csv, read_pairs_csv

# Made-up pairs with the awkward values the export must keep: an empty item,
# a trailing space, a leading space and a quote.
PAIRS = [("11/1/00-1069", "4710"), ("11/1/00-1069", "4710"), ("01/05/01-", ""), ("7/5/26-1", "421 "),
         ("7/5/26-1", " 98"), ("7/5/26-2", 'a"b')]


def test_pairs_csv_round_trip(spark):
    df = spark.createDataFrame(PAIRS, "basket_id string, item string")
    path = os.path.join(tempfile.mkdtemp(prefix="pairs-"), "out")
    export_pairs_csv(df, path)
    back = sorted(map(tuple, read_pairs_csv(spark, path).collect()))
    assert back == sorted(PAIRS)
    header = [open(os.path.join(path, f)).readline() for f in os.listdir(path) if f.endswith(".csv")]
    assert all(h == "DATE-CUSTOMER_ID,PRODUCT_ID\n" for h in header if h)


def _result(spark):
    rows = [("u1", ["100", "101", "98"]), ("u2", ["100", "101", "98"]), ("u3", ["100", "98"]),
            ("u4", ["100", "102"]), ("u5", ["101", "102"]), ("u6", ["99"])]
    return son_mine(spark.createDataFrame(rows, "basket_id string, items array<string>"), 3, 2)


def test_report_file_holds_the_report_lines(spark):
    r = _result(spark)
    lines = report_lines(r.candidates(), r.frequent())
    path = os.path.join(tempfile.mkdtemp(prefix="report-"), "report.txt")
    write_report_file(r.candidates(), r.frequent(), path)
    expected = [row["line"] for row in lines.orderBy("line_no").collect()]
    assert open(path).read() == "\n".join(expected)


def test_itemset_table_round_trip(spark):
    r = _result(spark)
    text = lambda df: df.select(F.array_join("itemset", ",").alias("itemset"), "size", "support")
    path = os.path.join(tempfile.mkdtemp(prefix="itemsets-"), "out")
    write_itemset_table(text(r.itemsets), text(r.frequent()), path)
    back = read_itemset_table(spark, path)
    assert back.dtypes == [("section", "string"), ("size", "bigint"), ("itemset", "string"), ("support", "bigint")]
    got = sorted(map(tuple, back.collect()))
    expected = sorted([("candidate",) + tuple(x) for x in text(r.itemsets).select("size", "itemset", "support").collect()]
                      + [("frequent",) + tuple(x) for x in text(r.frequent()).select("size", "itemset", "support").collect()])
    assert got == expected
    assert {x[2] for x in got if x[0] == "frequent"} <= {x[2] for x in got if x[0] == "candidate"}
