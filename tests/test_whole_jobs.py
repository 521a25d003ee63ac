"""The whole mining jobs: reruns after a stop, mining budgets and many chunks."""

import os

import pytest

from basketry.operators import itemsets, mining
from basketry.plans import retail, watch
from basketry.session import latest_output


def _content(spark, folder):
    with open(os.path.join(folder, "report.txt"), "rb") as report:
        text = report.read()
    tables = {t: sorted(map(str, spark.read.parquet(os.path.join(folder, t)).collect())) for t in ("baskets", "itemsets")}
    return sorted(os.listdir(os.path.dirname(folder))), sorted(n for n in os.listdir(folder) if not n.startswith(".")), text, tables


@pytest.mark.parametrize(("plans", "job"), [ (retail, "frequent_daily_products")])
def test_a_rerun_after_a_stop_replaces_the_output(spark, data_root, tmp_path, monkeypatch, plans, job):
    spark.conf.set("spark.basketry.output.dir", str(tmp_path))
    try:
        sf = os.path.join(data_root, "sf0.001")
        run = getattr(plans, job)
        first = sorted(map(tuple, run(spark, sf, support=25).collect()))
        folder = latest_output(spark, job)
        before = _content(spark, folder)

        def stop(*_):
            raise KeyboardInterrupt

        with monkeypatch.context() as stopped:
            stopped.setattr(plans, "write_report_file", stop)
            with pytest.raises(KeyboardInterrupt):
                run(spark, sf, support=40)
        with pytest.raises(FileNotFoundError, match="writing"):
            latest_output(spark, job)
        assert sorted(map(tuple, run(spark, sf, support=25).collect())) == first
        assert _content(spark, latest_output(spark, job)) == before and before[0] == ["latest"]
    finally:
        spark.conf.unset("spark.basketry.output.dir")


def test_mining_stops_before_a_level_over_its_budget(spark):
    baskets = spark.createDataFrame([(i, [f"p{k:02}" for k in range(12)]) for i in range(30)], "basket_id long, items array<string>")
    with pytest.raises(mining.MiningBudgetExceeded, match="level 3"):
        mining.apriori_mine(baskets, 20, row_budget=5000)
    assert mining.apriori_mine(baskets, 20, max_size=2, row_budget=5000).frequent().count() == 12 + 66


def test_many_chunks_count_the_same(spark, monkeypatch):
    rows = [(f"b{i}", sorted({f"p{(i * k) % 7}" for k in range(1, 5)})) for i in range(120)]
    baskets = spark.createDataFrame(rows, "basket_id string, items array<string>")

    def mined():
        result = mining.son_mine(baskets, 30, 9)
        return [sorted(map(str, df.collect())) for df in (result.candidate_supports(), result.local_frequent())]

    columns = mined()
    monkeypatch.setattr(mining, "MAX_CONDITIONAL_CHUNKS", 3)
    assert mined() == columns and columns[0]


def test_wide_baskets_are_matched(spark):
    wide = [str(i) for i in range(20_000)]
    baskets = spark.createDataFrame([(1, wide), (2, ["5", "7"]), (3, []), (4, None)], "basket_id long, items array<string>")
    sets = spark.createDataFrame([(1, ["5", "7"]), (2, ["5", "19999"]), (3, ["5", "x"])], "set_id long, itemset array<string>")
    assert sorted(map(tuple, itemsets.match_itemsets(baskets, sets).collect())) == [(1, 1), (1, 2), (2, 1)]


def test_default_business_set(spark, tmp_path):
    def chosen(*rows):
        path = str(tmp_path / f"{len(rows)}-{rows[-1][0]}")
        spark.createDataFrame(list(rows), "set_id long, domain string, items array<string>").write.parquet(f"{path}/watch_sets.parquet")
        return watch.default_business_set(spark, path)

    larger = (1, "business", ["a", "b", "c"]), (2, "business", ["a", "b", "c", "d"]), (3, "product", ["1", "2"])
    assert chosen(*larger) == ["a", "b", "c"]
    assert chosen(*larger, (5, "business", ["x", None, "y", "x"])) == ["x", "y"]
    assert chosen((9, "business", ["x"])) is None
