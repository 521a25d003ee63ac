"""Text reports read back and compared."""

from basketry.plans.report import compare_reports, read_frequent_itemsets, write_report_file


def _write(spark, path, frequent, others=()):
    schema = "itemset array<string>, size bigint"
    rows = [(list(s), len(s)) for s in frequent]
    write_report_file(
        spark.createDataFrame(rows + [(list(s), len(s)) for s in others], schema), spark.createDataFrame(rows, schema), str(path))


def test_reports_are_compared(spark, tmp_path):
    first = [("",), ("a, b",), ("(x)",), ("", "a, b"), ("b", "c", "d)")]
    second = [("(x)",), ("b",), ("", "a, b")]
    _write(spark, tmp_path / "1", first, [("only a candidate",), ("b",)])
    _write(spark, tmp_path / "2", second)
    _write(spark, tmp_path / "none", [], [("b",)])
    _write(spark, tmp_path / "empty", [])
    assert sorted(tuple(r.itemset) for r in read_frequent_itemsets(spark, str(tmp_path / "1")).collect()) == sorted(first)
    expected = {("", 1, "first"), ("a, b", 1, "first"), ("b,c,d)", 3, "first"), ("b", 1, "second")}
    found = [tuple(r) for r in compare_reports(spark, str(tmp_path / "1"), str(tmp_path / "2")).collect()]
    assert len(found) == 4 and set(found) == expected
    assert compare_reports(spark, str(tmp_path / "1"), str(tmp_path / "1")).count() == 0
    for bare in ("none", "empty"):
        assert {r.only_in for r in compare_reports(spark, str(tmp_path / bare), str(tmp_path / "2")).collect()} == {"second"}


def test_order_holds_over_splits(spark, tmp_path):
    frequent, others = [(f"f{i:05}",) for i in range(3000)], [(f"c{i:05}",) for i in range(3000)]
    _write(spark, tmp_path / "long", frequent, others)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
        assert {tuple(r.itemset) for r in read_frequent_itemsets(spark, str(tmp_path / "long")).collect()} == set(frequent)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
