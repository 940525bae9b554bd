"""The filter audit against counting by hand over small rows; all texts are made up for the tests."""

import re
from itertools import permutations

from leaguelens.llm.filter_audit import audit_filters

LONG = " ".join(f"word{i}" for i in range(120))
DOCS = [
    # doc_id, text, lang, good, toxic
    (1, LONG, "en", 1, 0),
    (2, LONG, "en", 1, 1),
    (2, LONG, "en", 1, 1),  # a repeated row
    (3, LONG, "de", None, 0),
    (4, "SHORT $ text", "de", 0, 1),
    (5, None, None, 1, None),
    (6, "", "de", 1, 0),
    (7, "same same " * 60, "en", 0, 1),
    (8, "A" * 50_000 + " é | x", "en", 1, 0),
    (9, f"{LONG} #", "en", None, None),
]
COLUMNS = "doc_id long, text string, lang string, key string, copies long"


def failures(rows):
    first = {}
    for i, text, *_ in sorted(rows, key=lambda r: r[0]):
        first.setdefault(text or "", i)
    for i, text, lang, good, toxic in rows:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        tests = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": first[text] < i,
        }
        yield lang or "", {f for f, failed in tests.items() if failed}, good == 1, toxic == 1


def by_hand(rows):
    marks, want, shapley = list(failures(rows)), {}, {}
    for part in {m[0] for m in marks}:
        for order in permutations("ABCDE"):
            left = [m for m in marks if m[0] == part]
            for step, f in enumerate(order, 1):
                removed = [m for m in left if f in m[1]]
                left = [m for m in left if f not in m[1]]
                fails = [m for m in marks if m[0] == part and f in m[1]]
                shapley[part, f] = shapley.get((part, f), 0) + len(removed)
                unique = sum(m[1] == {f} for m in fails)
                want[part, "".join(order), step] = [len(left), len(removed), len(fails) - len(removed), unique, sum(m[2] for m in removed), sum(m[3] for m in removed)]
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in want.items()}


def test_every_order_and_part(spark):
    docs = spark.createDataFrame([(i, t, lang, "x", 7) for i, t, lang, *_ in DOCS], COLUMNS).repartition(3)
    labels = spark.createDataFrame(list({(i, q, x) for i, _, _, q, x in DOCS}), "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in audit_filters(docs, labels).collect()}
    assert got == by_hand(DOCS)
    assert len(got) == 3 * 600


def test_no_documents_and_no_ids(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(spark.createDataFrame([], COLUMNS), labels).count() == 0
    rows = [(None, LONG, None, "x", 1), (4, LONG, None, "x", 1)]
    last = {r.filter_order: r for r in audit_filters(spark.createDataFrame(rows, COLUMNS), labels).where("step = 5").collect()}
    assert (last["ABCDE"].kept, last["ABCDE"].removed) == (1, 1)
