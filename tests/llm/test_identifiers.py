"""Personal data in texts against plain-Python matches.  All names, numbers and addresses are made up for the test."""

import random
import re

import pytest
from pyspark.sql import functions as F

from sahifa.llm import identifiers

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in doubled) % 10 == 0


def strict(text):
    found = []
    for place, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m.group())
            good = {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m.group().split(".")),
                    "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]
            if good:
                found.append((m.start(), place, m.end()))
    return sorted(found)


def spans(rows):
    return [tuple(s) for s in rows]


def test_strict_forms_match_plain_expressions(spark):
    rng = random.Random(5)
    parts = ["é", "😀", "a.b@c.de", "x@y", "@d.e-f", ".%q@w.x.", "1.2.3.4", "0001.2.3.256", "9.8.7.6.5.4.3.2", "4111 1111-1111 1111", "4111111111111111",
             "5", "12", " ", "-", "  ", "+", "+1 (310) 555-4510", "+49-30.1234567 (", "(", "\n", "wörd", "00", "+1", "79927398713000", "4465758382889437"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 14))) for _ in range(1500)]
    texts += [None, "", "7" * 20_000, "ab." * 10_000 + "@", "4 " * 9_000, "+1" + "(" * 9_000, "a@b.c " * 900, "1." * 9_000 + "x"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)
    found = {r.doc_id: spans(r.sure) for r in identifiers.find_identifiers(table).collect()}
    assert found == {k: strict(x) for k, x in enumerate(texts)}


@pytest.fixture(scope="module")
def letters(spark):
    """Texts with phone numbers of strict form after "call me at", and some of looser form."""
    rng = random.Random(6)
    number = lambda: f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
    texts = [f"Dear {k}th friend, please call me at {number()} or write" for k in range(30)]
    texts += ["Hello, call me at: 555 45 10 tonight", "the train of 555 45 11 people", "call me at noon", "call me at 10.20.30.40 or so", "the order 555 45 10 came"]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_known_contexts_reveal_looser_forms(letters):
    found = {r.doc_id: r for r in identifiers.find_identifiers(letters).collect()}
    assert all(len(found[k].sure) == 1 and found[k].spans == found[k].sure for k in range(30))
    assert spans(found[30].spans) == [(19, 3, 28)] and found[30].sure == []
    assert found[31].spans == found[32].spans == found[34].spans == []
    assert spans(found[33].spans) == [(11, 1, 22)]


def test_strings_found_once_teach_new_contexts(spark):
    # The second half never has a strict form: its context is learned from numbers that the first one has revealed.
    code = lambda k: f"{300 + k} {4000 + k}"
    texts = [f"my phone number {'+1 310 555 ' + str(1000 + k)} please" for k in range(200)]
    texts += [f"my phone number {code(k)} please" for k in range(30)] + [f"ring {code(k)} tomorrow" for k in range(30)] + ["ring 399 4999 tomorrow"]
    found = {r.doc_id: r for r in identifiers.find_identifiers(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert spans(found[260].spans) == [(5, 3, 13)]


def test_odd_tables(spark, letters):
    assert identifiers.find_identifiers(letters.limit(0)).count() == 0
    same = spark.createDataFrame([(None, "a@b.cd", 1)] * 3, "doc_id long, text string, row int")
    assert [(r.doc_id, spans(r.sure)) for r in identifiers.find_identifiers(same).collect()] == [(None, [(0, 0, 6)])] * 3
    span = F.struct(F.lit(3).alias("start"), F.lit(1).alias("place"), F.lit(9).alias("end"))
    assert same.select(identifiers.listed(F.array(span, span))).first()[0] == "ip:3:9,ip:3:9"
