"""Arabic headline normalization and tokenization."""

from pyspark.sql import functions as F

from sahifa.functions.text import normalize_arabic_title, space_word_count, tokens


def test_spelling_variants_fall_in_one_group(spark):
    # Made-up headline variants of one story for the test.
    variants = [
        "الرئيس يزور مصر والقاهرة",
        "عاجل: الرئيس يزور مصر والقاهرة",
        "الرَّئيسُ يزور مِصر والقاهرة",
        "الرئيـــس يزور مصر والقاهرة",
        "  الرئيس يزور\tمصر\nوالقاهرة  ",
    ]
    folded = ["أحمد إلى آخر مستشفى", "احمد الي اخر مستشفي", "إحمد إلى آخر مستشفى"]
    marbuta = ["مدينة جميلة", "مدينه جميله"]
    df = spark.createDataFrame([(t,) for t in variants + folded + marbuta], "t string")
    got = [r["n"] for r in df.select(normalize_arabic_title(F.col("t")).alias("n")).collect()]
    assert len(set(got[:5])) == 1
    assert len(set(got[5:8])) == 1
    assert got[8] == got[9]


def test_tokens_and_single_space_counts(spark):
    df = spark.createDataFrame([("بالرباط، 12 news—today!",), ("",), ("  ",)], "t string")
    rows = df.select(tokens(F.col("t")).alias("k"), space_word_count(F.col("t")).alias("w")).collect()
    assert [r["k"] for r in rows] == [["بالرباط", "12", "news", "today"], [], []]
    assert [r["w"] for r in rows] == [3, 1, 3]
