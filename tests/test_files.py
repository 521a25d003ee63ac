"""Jobs on a caller's own file: any header, awkward lines, exact report bytes, reruns."""

import os
import tempfile

import pytest

from basketry.plans.files import mine_pair_file, mine_pair_files, mine_retail_file, mine_retail_files
from basketry.plans.common import choose_support
from basketry.sources.till import quarantine_till_lines, read_till_lines

# Made-up file: its own header twice, an empty second field, quotes kept, a line without a comma.
PAIRS = 'member,venue\r\nu1,a\r\nu1,b\r\nu2,a\r\nu2,b\r\nu3,\r\nmember,venue\r\nu4,"a"\r\nlonely\r\n\r\nu5,,x\r\n'


def _file(text):
    path = os.path.join(tempfile.mkdtemp(prefix="own-file-"), "in.csv")
    with open(path, "w", newline="") as f:
        f.write(text)
    return path


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_pair_file_to_report(spark):
    path = _file(PAIRS)
    out = os.path.join(os.path.dirname(path), "report.txt")
    for _ in range(2):  # the rerun replaces the report
        got = _rows(mine_pair_file(spark, path, out, 1, support=2, chunks=1))
        assert got == [("", 1, 2, 5), ("a", 1, 2, 5), ("a,b", 2, 2, 5), ("b", 1, 2, 5)]
        sets = "(''),('a'),('b')\n\n('a', 'b')"
        assert open(out, newline="").read() == f"Candidates:\n{sets}\n\nFrequent Itemsets:\n{sets}"
    assert sorted(n for n in os.listdir(os.path.dirname(out)) if not n.startswith(".")) == ["in.csv", "report.txt"]
    assert _rows(mine_pair_file(spark, path, out, 2, support=2, chunks=1)) == [
        ("u1", 1, 2, 4), ("u1,u2", 2, 2, 4), ("u2", 1, 2, 4), ]


def test_report_without_frequent_sets(spark):
    path = _file(PAIRS)
    out = os.path.join(os.path.dirname(path), "report.txt")
    assert _rows(mine_pair_file(spark, path, out, 1, support=50, chunks=1)) == []
    assert open(out, newline="").read() == "Candidates:\nFrequent Itemsets:\n"


def test_retail_file(spark):
    # Made-up retail lines; the header is in other words and one line never closes its last quote.
    line = '"7/5/2026","0001","A","B","C","{}"\n'
    text = "DAY,WHO,A,B,C,WHAT\n" + line.format("007") + line.format("007") + line.format("8") + line.format("000")
    path = _file(text + line.format("9")[:-2] + "\nDAY,WHO,A,B,C,WHAT\n")
    out = os.path.join(os.path.dirname(path), "report.txt")
    got = _rows(mine_retail_file(spark, path, out, threshold=3, support=1, chunks=1))
    assert [r[0] for r in got if r[1] == 1] == ["", "7", "8"] and got[-1][3] == 1 and len(got) == 7
    assert _rows(mine_retail_file(spark, path, out, threshold=4, support=1, chunks=1)) == []


def _jobs(spark, run):
    """The result of ``run`` and how many Spark jobs it took."""
    group = tempfile.mktemp(prefix="jobs-")
    spark.sparkContext.setJobGroup(group, "counted")
    result = run()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return result, len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


def test_many_pair_files_take_as_many_jobs_as_one(spark):
    # Made-up files: one with another header and other baskets, one empty, one with a name that needs quoting.
    folder = tempfile.mkdtemp(prefix="own files %-")
    texts = {"a.csv": PAIRS, "b c.csv": "x,y\n1,a\n1,b\n2,b\n2,a\n2,c\nx,y\n", "empty.csv": "", "%20.csv": PAIRS.replace("u1", "u9")}
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w", newline="") as f:
            f.write(text)
    reports = {(os.path.join(folder, n), c): os.path.join(folder, f"{n}-{c}.txt") for n in texts for c in (1, 2)}
    one = dict(list(reports.items())[:1])
    _, jobs_of_one = _jobs(spark, lambda: _rows(mine_pair_files(spark, one, support=2)))
    got, jobs = _jobs(spark, lambda: _rows(mine_pair_files(spark, reports, support=2)))
    assert jobs <= jobs_of_one + 2
    written = {k: open(out, newline="").read() for k, out in reports.items()}
    expected = []
    for (path, case), out in reports.items():
        expected += [(path, case, *r) for r in _rows(mine_pair_file(spark, path, out, case, support=2))]
    assert got == sorted(expected) and len({r[0] for r in got}) == 3
    assert written == {k: open(out, newline="").read() for k, out in reports.items()}


def test_many_retail_files_are_mined_alone(spark):
    # Made-up retail lines: the two files share a customer and a day, but not their baskets.
    line = '"7/5/2026","0001","A","B","C","{}"\n'
    paths = [_file("DAY,WHO,A,B,C,WHAT\n" + "".join(map(line.format, items))) for items in ("1234", "3456", "78")]
    reports = {path: path + ".txt" for path in paths}
    got = _rows(mine_retail_files(spark, reports, threshold=3, support=1))
    written = [open(out, newline="").read() for out in reports.values()]
    expected = [(p, *r) for p, out in reports.items() for r in _rows(mine_retail_file(spark, p, out, threshold=3, support=1))]
    assert got == sorted(expected) and len(got) == 30
    assert written == [open(out, newline="").read() for out in reports.values()]


def test_bad_parameters(spark):
    with pytest.raises(ValueError):
        mine_pair_file(spark, "unused", "unused", 3)
    with pytest.raises(ValueError):
        mine_pair_file(spark, "unused", "unused", 1, support=0)
    with pytest.raises(ValueError):
        mine_retail_file(spark, "unused", "unused", support=0)


def test_unclosed_quotes_are_short(spark):
    # Made-up till lines: an open quote in the last field, in a later field, and well-formed ones.
    lines = ['"7/5/2026","1","a","b","c","4', '7/5/2026,1,a,b,c,4,1,2,"3', '"7/5/2026","1","a","b,x","c","4"',
             '7/5/2026,1,a,b 5",c,4', '"7/5/2026","1","say ""a""","b","c","4"', '7/5/2026,1,a,b,c,4,"' + 'x' * 50000]
    df = spark.createDataFrame([(i, "f", i, None, x) for i, x in enumerate(lines)],
                               "line_id long, src_file string, line_no int, loaded_ts timestamp_ntz, line string")
    assert [(r["line_id"], r["reason"]) for r in quarantine_till_lines(df).orderBy("line_id").collect()] == [
        (0, "short"), (1, "short"), (5, "short")]
    assert sorted(r["line_id"] for r in read_till_lines(df).collect()) == [2, 3, 4]


def test_explicit_share_is_exact():
    assert choose_support(100, None, 0.05, 0.01) == 5
    assert choose_support(100, None, None, 0.01) == 20
    assert choose_support(100, 3, 0.05, 0.01) == 3
