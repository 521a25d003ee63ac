"""Small hand-built inputs with known answers, including odd rows."""

from pyspark.sql import functions as F

from basketry.functions.columns import chunk_of, day_customer_key, format_itemset, key_month, calendar_day
from basketry.operators import itemsets as iops
from basketry.operators.baskets import build_baskets, qualifying_baskets, qualify_baskets
from basketry.operators.mining import apriori_mine, mine_chunked, son_mine, scaled_thresholds
from basketry.plans.report import report_lines
from basketry.sources.reviews import drop_header_rows, orient_pairs, read_review_pairs
from basketry.sources.till import daily_pairs, quarantine_till_lines, read_till_lines

PAIRS = [
    ("user_id", "business_id"), ("1", "100"), ("1", "98"), ("1", "101"), ("1", "100"), ("2", "100"), ("2", "98"),
    ("2", "101"), ("3", "100"), ("3", "98"), ("user_id", "business_id"), ("4", "100"), ("4", "102"),
    ("5", "101"), ("5", "102"), ("6", "99"),
]


def _pairs(spark):
    df = spark.createDataFrame(PAIRS, "user_id string, business_id string")
    return read_review_pairs(df.withColumn("review_ts", F.lit(None)).withColumn("ingested_ts", F.lit(None)))


def _mine(spark, case, support):
    pairs = _pairs(spark)
    oriented = orient_pairs(pairs, "user_id", "business_id") if case == 1 else orient_pairs(pairs, "business_id", "user_id")
    result = apriori_mine(build_baskets(oriented), support)
    return sorted((",".join(r["itemset"]), r["support"]) for r in result.frequent().collect())


def test_header_rows_dropped_everywhere(spark):
    df = spark.createDataFrame(PAIRS, "user_id string, business_id string")
    assert drop_header_rows(df).count() == len(PAIRS) - 2


def test_baskets_both_directions(spark):
    pairs = _pairs(spark)
    users = {r["basket_id"]: r["items"] for r in build_baskets(orient_pairs(pairs, "user_id", "business_id")).collect()}
    assert users["1"] == ["100", "101", "98"] and users["6"] == ["99"]
    businesses = {r["basket_id"]: r["items"] for r in build_baskets(orient_pairs(pairs, "business_id", "user_id")).collect()}
    assert businesses["100"] == ["1", "2", "3", "4"] and businesses["102"] == ["4", "5"]


def test_frequent_business_sets_by_support(spark):
    assert _mine(spark, 1, 2) == sorted([("100", 4), ("101", 3), ("102", 2), ("98", 3), ("100,101", 2),
                                         ("100,98", 3), ("101,98", 2), ("100,101,98", 2)])
    assert _mine(spark, 1, 3) == sorted([("100", 4), ("101", 3), ("98", 3), ("100,98", 3)])
    assert _mine(spark, 1, 4) == [("100", 4)]
    assert _mine(spark, 1, 5) == []


def test_frequent_user_sets_by_support(spark):
    assert _mine(spark, 2, 3) == sorted([("1", 3), ("2", 3), ("1,2", 3)])
    assert _mine(spark, 2, 2) == sorted([("1", 3), ("2", 3), ("3", 2), ("4", 2), ("5", 2), ("1,2", 3), ("1,3", 2),
                                         ("2,3", 2), ("1,2,3", 2)])


def test_report_with_given_chunks(spark):
    pairs = _pairs(spark)
    baskets = build_baskets(orient_pairs(pairs, "user_id", "business_id")).withColumn(
        "chunk", F.when(F.col("basket_id").isin("1", "2", "3"), 0).otherwise(1)
    )
    thr = scaled_thresholds({0: 3, 1: 3}, 3)
    assert thr == {0: 1, 1: 1}
    result = mine_chunked(baskets, thr, 3)
    lines = [r["line"] for r in report_lines(result.candidates(), result.frequent()).orderBy("line_no").collect()]
    assert lines == [
        "Candidates:",
        "('100'),('101'),('102'),('98'),('99')",
        "",
        "('100', '101'),('100', '102'),('100', '98'),('101', '102'),('101', '98')",
        "",
        "('100', '101', '98')",
        "",
        "Frequent Itemsets:",
        "('100'),('101'),('98')",
        "",
        "('100', '98')",
    ]


def test_report_when_nothing_is_frequent(spark):
    pairs = _pairs(spark)
    baskets = build_baskets(orient_pairs(pairs, "user_id", "business_id"))
    result = son_mine(baskets, 100, 2)
    lines = [r["line"] for r in report_lines(result.candidates(), result.frequent()).orderBy("line_no").collect()]
    assert lines == ["Candidates:", "Frequent Itemsets:", ""]


def test_support_boundary_is_inclusive(spark):
    rows = [(f"a{i}", ["a", "b"]) for i in range(7)] + [(f"b{i}", ["b"]) for i in range(93)]
    baskets = spark.createDataFrame(rows, "basket_id string, items array<string>")
    got = sorted((",".join(r["itemset"]), r["support"]) for r in apriori_mine(baskets, 7).frequent().collect())
    assert got == [("a", 7), ("a,b", 7), ("b", 100)]


def test_more_chunks_than_baskets_gives_same_frequent_sets(spark):
    pairs = _pairs(spark)
    baskets = build_baskets(orient_pairs(pairs, "user_id", "business_id"))
    one = sorted(map(tuple, son_mine(baskets, 2, 1).frequent().select(F.array_join("itemset", ","), "support").collect()))
    many = sorted(map(tuple, son_mine(baskets, 2, 50).frequent().select(F.array_join("itemset", ","), "support").collect()))
    assert one == many


def test_extend_and_prune(spark):
    sets = spark.createDataFrame([(["a", "b"],), (["a", "c"],), (["a", "d"],), (["b", "c"],)], "itemset array<string>")
    ext = sorted(r["itemset"] for r in iops.extend_itemsets(sets).collect())
    assert ext == [["a", "b", "c"], ["a", "b", "d"], ["a", "c", "d"]]
    kept = [r["itemset"] for r in iops.prune_candidates(iops.extend_itemsets(sets), sets).collect()]
    assert kept == [["a", "b", "c"]]
    singles = spark.createDataFrame([(["a"],), (["b"],), (["c"],)], "itemset array<string>")
    assert sorted(r["itemset"] for r in iops.extend_itemsets(singles).collect()) == [["a", "b"], ["a", "c"], ["b", "c"]]


def test_containment_join_and_support(spark):
    pairs = _pairs(spark)
    baskets = build_baskets(orient_pairs(pairs, "user_id", "business_id"))
    sets = spark.createDataFrame([(1, ["100", "98"]), (2, ["102", "98"])], "set_id long, itemset array<string>")
    matches = sorted((r["set_id"], r["basket_id"]) for r in iops.match_itemsets(baskets, sets).collect())
    assert matches == [(1, "1"), (1, "2"), (1, "3")]
    support = {r["set_id"]: r["support"] for r in iops.itemset_support(baskets, sets).collect()}
    assert support == {1: 3, 2: 0}


def test_itemset_order_is_by_items_not_text(spark):
    df = spark.createDataFrame([(["a b", "c"],), (["a", "z"],)], "itemset array<string>").withColumn("size", F.lit(2))
    ranked = iops.rank_itemsets(df).orderBy("rank").collect()
    assert [r["itemset"] for r in ranked] == [["a", "z"], ["a b", "c"]]


# Till lines below are made up for the test, with the kinds of damage real exports carry.
TILL = [
    (1, "f1", 1, '"TRANSACTION_DT","CUSTOMER_ID","AGE","AREA","SUB","PRODUCT_ID","QTY"'),
    (2, "f1", 2, '"11/1/2000","00001069","x","x","x","0004710","1"'),
    (3, "f1", 3, '"11/1/2000","00001069","x","x","x","0004710","1"'),
    (4, "f1", 4, '"11/1/2000","00001069","x","x","x","0000098","1"'),
    (5, "f1", 5, '"11/2/2000","00001069","x","x","x","4710","1"'),
    (6, "f1", 6, '"11/2/2000","00001069","x","x","x","98","1"'),
    (7, "f1", 7, '11/1/2000,00020020,x,"a, quoted",x,4710,1'),
    (8, "f1", 8, '"11/1/2000","00020020","x","x","x","98","1"\r'),
    (9, "f1", 9, '"11/1/2000","00020020","x","x","x","500","1"'),
    (10, "f1", 10, '"01/05/2001","0000","x","x","x","000","1"'),
    (11, "f1", 11, ""),
    (12, "f1", 12, '"7/1/2026","0000000236","65+","Z37"'),
    (13, "f1", 13, '"2026-07-05","0000000236","65+","Z37","636932","0036213619522","1"'),
    (14, "f1", 14, 'TRANSACTION_DT,CUSTOMER_ID,AGE,AREA,SUB,PRODUCT_ID,QTY'),
    (15, "f1", 15, '"7/5","1","x","x","x","5 ","1","free text ""quoted"", long"'),
]


def _till(spark):
    return spark.createDataFrame(
        [(i, f, n, None, line) for i, f, n, line in TILL],
        "line_id long, src_file string, line_no int, loaded_ts timestamp_ntz, line string",
    )


def test_till_lines_clean_pairs(spark):
    pairs = sorted((r["basket_id"], r["item"]) for r in daily_pairs(read_till_lines(_till(spark))).collect())
    assert pairs == sorted([
        ("11/1/00-1069", "4710"), ("11/1/00-1069", "4710"), ("11/1/00-1069", "98"),
        ("11/2/00-1069", "4710"), ("11/2/00-1069", "98"),
        ("11/1/00-20020", "4710"), ("11/1/00-20020", "98"), ("11/1/00-20020", "500"),
        ("01/05/01-", ""),
    ])


def test_till_quarantine_reasons_cover_every_line(spark):
    till = _till(spark)
    reasons = {r["line_id"]: r["reason"] for r in quarantine_till_lines(till).collect()}
    assert reasons == {1: "header", 11: "blank", 12: "short", 13: "bad_date", 14: "header", 15: "bad_date"}
    assert read_till_lines(till).count() + len(reasons) == len(TILL)


def test_retail_size_filter(spark):
    pairs = daily_pairs(read_till_lines(_till(spark)))
    got = lambda t: sorted((",".join(r["itemset"]), r["support"])
                           for r in apriori_mine(qualifying_baskets(pairs, t), {1: 3, 2: 2, 3: 1}[t]).frequent().collect())
    assert got(1) == [("4710", 3), ("4710,98", 3), ("98", 3)]
    assert got(2) == [("4710", 2), ("4710,98", 2), ("98", 2)]
    assert got(3) == []
    assert qualify_baskets(pairs, 2).count() == 6


def test_column_functions(spark):
    df = spark.createDataFrame([("07/05/2026", "0001234", "7/5/26-1", "x")], "d string, c string, k string, bad string")
    r = df.select(
        day_customer_key("d", "c").alias("key"), calendar_day("d").alias("day"), key_month("k").alias("m"),
        calendar_day("bad").alias("none"), format_itemset(F.array(F.lit("a"))).alias("f"),
        chunk_of(F.lit("7/1/26-361"), 5).alias("chunk"),
    ).first()
    assert r["key"] == "07/05/26-1234" and str(r["day"]) == "2026-07-05" and r["m"] == "2026-07"
    assert r["none"] is None and r["f"] == "('a')" and r["chunk"] == 4


def test_baskets_containing_and_item_universe(spark):
    from basketry.operators.baskets import distinct_items

    baskets = build_baskets(orient_pairs(_pairs(spark), "user_id", "business_id"))
    got = sorted(r["basket_id"] for r in iops.baskets_containing(baskets, ["98", "100", None]).collect())
    assert got == ["1", "2", "3"]
    assert iops.baskets_containing(baskets, []).count() == 6
    assert [r["item"] for r in distinct_items(baskets).collect()] == ["100", "101", "102", "98", "99"]
