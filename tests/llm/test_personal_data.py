"""All addresses and numbers here are made up for the tests."""

import random
import re

import corpora

from clickflow.llm import personal_data


def slow_luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def slow_spans(text):
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 13 <= len(digits) <= 19 and slow_luhn(digits):
            found.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def test_rules_match_the_patterns():
    draw = random.Random(2)
    for _ in range(20_000):
        text = "".join(draw.choices("a1.@ -+(é0", weights=[3, 8, 5, 2, 2, 2, 2, 1, 1, 2], k=draw.randint(0, 40)))
        assert list(personal_data.rule_spans(text)) == slow_spans(text), text


def test_documents_keep_their_rule_spans_and_gain_telling_ones(spark):
    draw = random.Random(4)
    number = lambda k: "".join(draw.choices("0123456789", k=k))
    rows = []
    for i in range(400):
        mail, phone = f"{corpora.sentence(i, 1)}.{number(2)}@mail.example.com", f"+1 ({number(3)}) 555-{number(4)}"
        rows.append((i, f"{corpora.sentence(i, 9)} {mail} and {phone} on {number(8)}/{number(9)} é"))
    rows += [(400 + i, r[1]) for i, r in enumerate(corpora.odd_rows())]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert len(found) == len(rows)
    texts = dict(rows)
    for r in found:
        known = [tuple(s) for s in r.spans if s.kind != "other"]
        assert known == slow_spans(texts[r.doc_id] or "")
        for s in r.spans:
            assert s.kind != "other" or not any(a < s.end and s.start < b for _, a, b in known)


def test_wider_forms_are_found_and_plain_numbers_are_not(spark):
    """Documents that hold only forms which no rule finds, beside a corpus that teaches them."""
    draw = random.Random(5)
    number = lambda k: "".join(draw.choices("0123456789", k=k))
    wide = [
        lambda i: f"({number(3)}) 555-{number(4)}",
        lambda i: f"{number(3)}-555-{number(4)}",
        lambda i: f"{corpora.sentence(i, 1)}.{number(2)} (at) mail (dot) example (dot) com",
        lambda i: f"account number {number(11)}",
    ]
    plain = [lambda i: number(16), lambda i: number(9), lambda i: f"20{number(2)}-0{1 + i % 9}-1{i % 10}",
             lambda i: f"contact 20{number(2)}-0{1 + i % 9}-1{i % 10}"]
    known = [lambda i: f"{corpora.sentence(i, 1)}@mail.example.com", lambda i: f"+1 ({number(3)}) 555-{number(4)}"]
    rows = []
    for sort, forms in enumerate((wide, plain, known)):
        rows += [(1000 * sort + i, f"{corpora.sentence(i, 9)} {forms[i % len(forms)](i)} {corpora.sentence(i + 1, 9)}")
                 for i in range(80 if sort == 0 else 400)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    others = {r.doc_id for r in found if any(s.kind == "other" for s in r.spans)}
    for form in range(len(wide)):
        ids = set(range(form, 80, len(wide)))
        assert len(others & ids) >= 0.9 * len(ids), form
    rules_alone = {r.doc_id for r in found if any(s.kind != "other" for s in r.spans)}
    assert len({i for i in others - rules_alone if 1000 <= i < 2000}) <= 8


def test_no_documents_and_extra_columns(spark):
    assert personal_data.find_personal_data(corpora.no_docs(spark)).count() == 0
    assert personal_data.find_personal_data(corpora.odd_docs(spark)).count() == len(corpora.odd_rows())


def test_trees_learn_from_every_example(spark):
    found = spark.range(60_000).selectExpr(
        "array(struct(double(id % 2) AS label, array(double(id % 3), 1D) AS features)) AS examples"
    )
    rows = personal_data.weighted_examples(found).collect()
    assert sum(r.weight for r in rows) == 60_000
    assert len(rows) == 2 * 3 * 2  # one for each label, form and side of the split
