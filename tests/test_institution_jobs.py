"""School-statistics collection: resume, append, CSV round trip and the upserting stream."""

import os
import re
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from staywise.functions.html_stats import label_values
from staywise.operators import institutions as ins
from staywise.plans import institutions as jobs
from staywise.plans.institution_sql import PENDING_INSTITUTIONS_SQL
from staywise.sources.institution_csv import append_institution_stats, read_institution_csv, write_institution_csv
from staywise.sources.schemas import INSTITUTION_SCHEMA
from staywise.sources.tables import TableFolder
from staywise.streaming import institution_stats_stream as stream
from tests.oracle import assert_same


def _fresh(prefix):
    return tempfile.mkdtemp(prefix=prefix, dir="/tmp")


def _py_amount(text):
    if text is None or text == "––":
        return None
    digits = re.sub(r"[^0-9.]", "", text)
    if not re.search(r"[0-9]", digits) or digits.count(".") > 1:
        return None
    value = float(digits)
    return value * 1000 if "K" in text else value


def _py_percent(text):
    if text is None or text == "––":
        return None
    body = text[:-1].strip()
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", body):
        return None
    return float(body) / 100


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_pending_matches_sql(spark, root, folder_name):
    folder = os.path.join(root, folder_name)
    assert_same(jobs.run_pending_institutions(spark, folder), folder, PENDING_INSTITUTIONS_SQL)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_stats_match_brute_force(spark, root, folder_name):
    """Spark result against plain Python over the collected tables."""
    t = TableFolder(spark, os.path.join(root, folder_name))
    names = {r.title for r in t.institution_names().collect() if r.title is not None}
    done = {r.university for r in t.institutions().collect()}
    pages = [r for r in t.institution_pages().collect() if r.http_status == 200 and r.html is not None]
    want = {}
    for name in names - done:
        mine = [p for p in pages if p.query == name]
        if not mine:
            want[name] = (None, None, None)
            continue
        latest = max(mine, key=lambda p: (p.fetched_at, p.page_id))
        v = label_values(latest.html)
        want[name] = (_py_amount(v["cost_text"]), _py_percent(v["graduation_text"]), _py_percent(v["acceptance_text"]))
    got = {r.university: (r.avg_cost_after_aid, r.graduation_rate, r.acceptance_rate) for r in ins.institution_stats(t.institution_names(), t.institutions(), t.institution_pages()).collect()}
    assert set(got) == set(want)
    for k in want:
        for a, b in zip(got[k], want[k]):
            assert (a is None and b is None) or a == pytest.approx(b), (k, got[k], want[k])


def test_rerun_appends_nothing_and_resumes(spark, sf001):
    out = os.path.join(_fresh("staywise-stats-"), "stats")
    t = TableFolder(spark, sf001)
    jobs.start_output(t.institutions(), out)
    pending = jobs.run_pending_institutions(spark, sf001).count()
    first = jobs.run_institution_stats(spark, sf001, out).count()
    assert first == pending
    assert read_institution_csv(spark, out).count() == t.institutions().count() + pending
    assert jobs.run_institution_stats(spark, sf001, out).count() == 0
    assert read_institution_csv(spark, out).count() == t.institutions().count() + pending


def test_resume_after_partial_run(spark, sf001):
    """A run stopped after some schools continues with the rest only."""
    out = os.path.join(_fresh("staywise-stats-"), "stats")
    t = TableFolder(spark, sf001)
    jobs.start_output(t.institutions(), out)
    full = ins.institution_stats(t.institution_names(), t.institutions(), t.institution_pages())
    some = full.orderBy("university").limit(3)
    append_institution_stats(some, out)
    rest = jobs.run_institution_stats(spark, sf001, out)
    assert rest.count() == full.count() - 3
    assert read_institution_csv(spark, out).select("university").distinct().count() == t.institutions().select("university").union(full.select("university")).distinct().count()


def test_csv_round_trip_keeps_names_and_nulls(spark):
    # Invented school names with quotes, commas, Unicode and padding.
    rows = [
        ('St. "Quoted" College, North', 1000.5, None, 0.25),
        ("Université de Lumvar", None, 0.5, None),
        ("  Padded School ", 12.0, 0.0, 1.0),
        ("Comma, Only", 1e7, 0.0001, None),
        ("", 5.0, None, None),
        (None, 6.0, None, None),
        ('back\\slash\\", "', None, None, None),
    ]
    df = spark.createDataFrame(rows, INSTITUTION_SCHEMA)
    out = os.path.join(_fresh("staywise-csv-"), "stats")
    write_institution_csv(df.limit(2), out)
    append_institution_stats(df.subtract(df.limit(2)), out)
    back = read_institution_csv(spark, out).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(rows, key=repr)
    with open(next(os.path.join(out, f) for f in sorted(os.listdir(out)) if f.endswith(".csv")), encoding="utf-8") as fh:
        assert fh.readline().strip() == "University,Avg Cost After Aid,Graduation Rate,Acceptance Rate"


def test_stream_restart_gives_latest_page_per_school(spark, sf001):
    t = TableFolder(spark, sf001)
    pages = t.institution_pages()
    work = _fresh("staywise-stream-")
    source = os.path.join(work, "pages")
    table = os.path.join(work, "table")
    ckpt = os.path.join(work, "checkpoint")
    # Later pages arrive first and earlier ones in a second run that restarts from the checkpoint.
    ranked = pages.withColumn("r", F.percent_rank().over(Window.orderBy(F.desc("fetched_at"), "page_id")))
    ranked.where("r < 0.5").drop("r").coalesce(2).write.mode("append").parquet(source)

    def run():
        q = stream.start_institution_stats_stream(spark, source, t.institution_names(), t.institutions(), table, ckpt)
        q.awaitTermination()

    run()
    first = stream.read_current(spark, table).count()
    ranked.where("r >= 0.5").drop("r").coalesce(2).write.mode("append").parquet(source)
    run()
    run()  # nothing new: the table must not change
    got = {r.university: (r.page_id, r.avg_cost_after_aid, r.graduation_rate, r.acceptance_rate) for r in stream.read_current(spark, table).collect()}
    pending = ins.pending_institutions(t.institution_names(), t.institutions())
    latest = {r.university: r.page_id for r in ins.latest_page_values(pages, pending).collect()}
    batch = {r.university: r for r in ins.institution_stats(t.institution_names(), t.institutions(), pages).collect()}
    want = {u: (pid, batch[u].avg_cost_after_aid, batch[u].graduation_rate, batch[u].acceptance_rate) for u, pid in latest.items()}
    assert got == want
    assert 0 < first <= len(want)


def test_stream_reads_a_folder_and_goes_on_with_a_new_checkpoint(spark, sf001):
    """A table in part files gives all schools, also for a second query on the same output."""
    t = TableFolder(spark, sf001)
    work = _fresh("staywise-stream-")
    source, table = os.path.join(work, "institution_pages.parquet"), os.path.join(work, "table")
    pages = t.institution_pages()
    pages.where("page_id % 2 = 0").repartition(3).write.parquet(source)

    def run(checkpoint):
        stream.start_institution_stats_stream(spark, source, t.institution_names(), t.institutions(), table, os.path.join(work, checkpoint)).awaitTermination()

    run("one")
    pages.where("page_id % 2 = 1").write.mode("append").parquet(source)
    run("two")
    pending = ins.pending_institutions(t.institution_names(), t.institutions())
    want = {r.university: r.page_id for r in ins.latest_page_values(pages, pending).collect()}
    assert {r.university: r.page_id for r in stream.read_current(spark, table).collect()} == want


def test_csv_columns_are_matched_by_header(spark):
    """Files made up for the test: one in reverse order, with a line break in a name."""
    folder = _fresh("staywise-csv-")
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as file:
        file.write('Acceptance Rate,Graduation Rate,Avg Cost After Aid,University\n0.25,0.5,18000,"North\nCollege"\n')
    with open(os.path.join(folder, "b.csv"), "w", encoding="utf-8") as file:
        file.write("University,Avg Cost After Aid,Graduation Rate,Acceptance Rate\nSouth,,0.75,\n")
    rows = sorted(map(tuple, read_institution_csv(spark, folder).collect()))
    assert rows == [("North\nCollege", 18000.0, 0.5, 0.25), ("South", None, 0.75, None)]


def test_second_run_skips_a_name_with_a_line_break(spark, sf001):
    out = os.path.join(_fresh("staywise-stats-"), "stats")
    names = spark.createDataFrame([("Two\nLines",)], "title string")  # made up for the test
    pages = TableFolder(spark, sf001).institution_pages()
    jobs.start_output(TableFolder(spark, sf001).institutions(), out)
    jobs.start_output(TableFolder(spark, sf001).institutions(), out)  # an existing folder stays as it is
    assert jobs.collect_institution_stats(spark, names, pages, out).count() == 1
    assert jobs.collect_institution_stats(spark, names, pages, out).count() == 0


def test_stream_job_reads_a_table_in_one_file_and_in_a_folder(spark, sf001):
    """The registered job gives the same rows for both forms of the page table."""
    copy = _fresh("staywise-tables-")
    for name in ("institution_pages", "institution_names", "institutions"):
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).repartition(3).write.parquet(os.path.join(copy, f"{name}.parquet"))
    assert os.path.isfile(os.path.join(sf001, "institution_pages.parquet"))
    one, many = (sorted(map(tuple, stream.run_institution_stats_stream(spark, folder).collect())) for folder in (sf001, copy))
    assert one == many and one


@pytest.mark.parametrize(
    "html, value",
    [
        ("<table><tr><td>Graduation rate<td>87%</table>", "87%"),
        ("<table><tr><th>Graduation rate<th>87%<tr><td>x<td>y</table>", "87%"),
        ("<table><tr><td>Graduation rate<tr><td>5%</table>", None),
        ("<ul><li>Graduation rate<li><b>87</b>%</ul>", "87%"),
        ("<dl><dt>Graduation rate<dd>87 %<dt>Other<dd>1</dl>", "87 %"),
        ("<p>Graduation rate<p>87%", "87%"),
        ("<p>Graduation rate<div>87%</div>", "87%"),
        ("<ul><li>Graduation rate<ul><li>inner</ul><li>87%</ul>", "87%"),
        ("<table><tr><td><table><tr><td>Graduation rate</table><td>87%</table>", None),
    ],
)
def test_values_follow_labels_without_end_tags(html, value):
    """Pages made up for the test, as browsers read them."""
    assert label_values(html)["graduation_text"] == value
