"""Personal data spans against plain patterns. All addresses and numbers are made up for the test."""

import random
import re

from fleetcast.llm.personal_data import find_spans, luhn, personal_data, redact, redact_documents

PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) < 256 for p in s.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(d := re.sub(r"\D", "", s)) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(re.sub(r"\D", "", s)) <= 15),
}


def plain(text):
    return sorted(((m.start(), m.end(), k) for k, (p, ok) in PLAIN.items() for m in re.finditer(p, text) if ok(m[0])),
                  key=lambda s: (s[0], list(PLAIN).index(s[2])))


def test_random_texts_equal_plain_patterns():
    rng = random.Random(5)
    pieces = ["a.b@c.de", "@", "x@y", "@@", "_", "1.2.3.4", "300.1.1.1", ".", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-9999",
              "+", " ", "é", "٣", "a", "7", "-", "10.0.0.1.5", "b@c.d_e@f.g", "00000000000000000", "\n", "ü@x.y"]
    for _ in range(4000):
        text = "".join(rng.choices(pieces, k=rng.randrange(12)))
        assert [s[:3] for s in find_spans(text) if s[2] in PLAIN] == plain(text), text


def test_context_decides_about_national_ids_and_checksums_about_accounts():
    assert not find_spans("part 123-45-6789") and [s[2] for s in find_spans("SSN: 123-45-6789")] == ["national_id"]
    kinds = [s[2] for s in find_spans("to DE89 3704 0044 0532 0130 00 now")]
    assert "iban" in kinds and "iban" not in [s[2] for s in find_spans("to DE88 3704 0044 0532 0130 00 now")]


def test_account_numbers_end_where_their_checksum_holds():
    number = "DE89 3704 0044 0532 0130 00"
    for before, own, after in [("IBAN ", number, " BIC COBADEFFXXX"), ("", number.replace(" ", ""), " 50 EUR"), ("", number, ""),
                               ("AB12 3456 7890 1234 ", number, " TO PAY 7"), ("", number, " " + "A1 " * 30), ("", number, ".")]:
        found = [s[:2] for s in find_spans(before + own + after) if s[2] == "iban"]
        assert found == [(len(before), len(before + own))], before + own + after
    assert not [s for s in find_spans(number.replace(" ", "") + "7 EUR") if s[2] == "iban"]


def test_table(spark):
    rows = [(1, None, 5), (2, "", 5), (3, "mail é@ a@b.cd, 10.0.0.1", 5), (None, "9" * 200_000, 5), (3, "mail é@ a@b.cd, 10.0.0.1", 5)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    found = sorted(map(tuple, personal_data(frame).collect()), key=str)
    assert len(found) == 5 and found[2] == found[3] and found[2][-1] == "email:8:14,ip:16:24"
    assert redact("a@b.cd and 1.2.3.4", find_spans("a@b.cd and 1.2.3.4")) == "<email> and <ip>"
    assert [r["text"] for r in redact_documents(frame).collect() if r["doc_id"] == 1] == [None]
    assert personal_data(frame.limit(0)).count() == 0
