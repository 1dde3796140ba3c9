import re

from helpers import DOC_FIELDS, documents

from webloom.llm.personal_data import find_personal_data, mask_personal_data

# All addresses, numbers and secrets below are made up for these tests.
TEXTS = [
    None, "", "nothing here",
    "write to ann.lee@mail.example.com_bob@x.example or @no or a@b, é🙂 z%z@q.example.",
    "ips 10.0.0.1 999.1.1.1 1.2.3 1.2.3.4.5.6.7.8 010.000.1.255",
    "cards 4111 1111 1111 1111 and 4111-1111-1111-1112, 4111111111111111 5500005555555559",
    "call +1 (555) 010-9999 or +12 or +49 30 1234567, +1..........2, +1234567890123456",
    "iban DE89 3704 0044 0532 0130 00 or DE89370400440532013001",
    'my ssn 078-05-1120 but order 078-05-1120; token = "0a1b2c3d4e5f60718293a4b5c6d7e8f9" and 0a1b2c3d4e5f60718293a4b5c6d7e8f9',
    "mark \u0001 a@b.example \u0001", "9" * 4000 + " " + "a." * 3000 + "@ " + "+" * 2000 + "1 2" * 2000,
]


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def base(text):
    """The four common kinds by plain regular expressions."""
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    found = [(m.start(), k, m.end(), name) for k, (name, pattern, valid) in enumerate(kinds) for m in re.finditer(pattern, text or "") if valid(m[0])]
    return [(name, start, end) for start, _, end, name in sorted(found)]


def test_common_kinds_match_plain_expressions_and_others_are_added(spark):
    docs = documents(spark, TEXTS).withColumnRenamed("lang", "found")
    got = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["found"]] for r in find_personal_data(docs).collect()}
    common = {"email", "ip", "card", "phone"}
    for i, text in enumerate(TEXTS):
        assert [s for s in got[i] if s[0] in common] == base(text), text
    assert [s[0] for s in got[7] if s[0] == "iban"] == ["iban"]  # the second has a wrong checksum
    assert [(k, s) for k, s, _ in got[8] if k not in common] == [("national_id", 7), ("secret", TEXTS[8].index("0a1b"))]  # only with a hint before it


def test_masking_keeps_rows_and_other_text(spark):
    docs = documents(spark, TEXTS)
    got = {r["doc_id"]: r["text"] for r in mask_personal_data(docs).collect()}
    assert mask_personal_data(docs).columns == docs.columns
    assert got[0] is None and got[1] == "" and got[2] == TEXTS[2]
    assert got[7] == "iban <iban> or DE89370400440532013001"
    assert got[5].startswith("cards <card> and 4111-1111-1111-1112, ")


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], DOC_FIELDS)).count() == 0
