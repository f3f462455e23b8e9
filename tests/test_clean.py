"""Cleaning rules: filter, fill, trim of U+0020 only, and the single-space word count."""

from sahifa.operators.clean import clean_articles

CASES = [
    ("one two", "one two", 2),
    ("  one two  ", "one two", 2),
    ("one  two", "one  two", 3),
    ("", "", 1),
    ("   ", "", 1),
    (None, "No Content", 2),
    ("one\ntwo", "one\ntwo", 1),
    ("one.two three", "one.two three", 2),
    ("one\u00a0two", "one\u00a0two", 1),
    ("\t one", "\t one", 2),
    ("خبر عاجل اليوم", "خبر عاجل اليوم", 3),
]


def _frame(spark, rows):
    return spark.createDataFrame(rows, "id int, title string, date string, image string, content string, "
                                       "url string, source string")


def test_content_cases(spark):
    rows = [(i, "t", "d", "i", c, "u", "s") for i, (c, _, _) in enumerate(CASES)]
    got = {r["id"]: (r["content"], r["word_count"], r["processed"])
           for r in clean_articles(_frame(spark, rows)).collect()}
    assert got == {i: (out, wc, True) for i, (_, out, wc) in enumerate(CASES)}


def test_url_filter_and_fills(spark):
    rows = [(1, None, None, None, "c", None, None), (2, None, None, None, "c", "", None),
            (3, " t ", " d ", " i ", "c", " u ", " s ")]
    got = {r["id"]: (r["title"], r["date"], r["image"], r["url"], r["source"])
           for r in clean_articles(_frame(spark, rows)).collect()}
    assert got == {2: ("Untitled", None, None, "", "Unknown"), 3: ("t", "d", "i", "u", "s")}


def test_cleaning_is_idempotent(spark):
    rows = [(i, " t ", "d", "i", c, "u", "s") for i, (c, _, _) in enumerate(CASES)]
    once = clean_articles(_frame(spark, rows))
    twice = clean_articles(once.drop("word_count", "processed"))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.select(*once.columns).collect()))


def test_clean_plan_has_no_python_and_no_shuffle(spark):
    rows = [(1, "t", "d", "i", "c", "u", "s")]
    plan = clean_articles(_frame(spark, rows))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan and "ArrowEval" not in plan
