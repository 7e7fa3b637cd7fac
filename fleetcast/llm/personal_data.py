"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score.

E-mail and IP addresses, payment cards and phone numbers are always reported when their own test
holds. Account numbers (IBAN) and national identity numbers look like much else, so they are reported
only if checksum and context together reach the accepted score.
"""

from __future__ import annotations

import re
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "national_id")
BASE_KINDS = 4
ACCEPTED_SCORE = 0.6
#: Code points before a span in which context words count.
CONTEXT_REACH = 60

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile(r"[0-9]")
# A run of digits matches or fails as a whole, so a match can only begin at its first digit.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Only looked at, so that a number can begin inside a run that turns out to be none.
_IBAN = re.compile(r"(?<![A-Za-z0-9])(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}))")
_TOKEN_END = re.compile(r"(?<=[A-Z0-9])(?![A-Za-z0-9])")
_NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_NOT_DIGITS = re.compile(r"[^0-9]+")

_CONTEXT = {
    "email": re.compile(r"mail|contact|write to|kontakt|correo|courriel", re.I),
    "ip": re.compile(r"\bip\b|address|server|host|adresse", re.I),
    "card": re.compile(r"card|visa|credit|payment|karte|tarjeta|carte", re.I),
    "phone": re.compile(r"phone|call|tel|mobile|fax", re.I),
    "iban": re.compile(r"iban|account|bank|konto|cuenta|compte", re.I),
    "national_id": re.compile(r"ssn|social security|identity|national id", re.I),
}


def luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def mod97(account: str) -> bool:
    """The checksum of account numbers: letters count from 10, the first four characters come last."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str):
    """Leftmost non-overlapping addresses, looked for around each @ instead of from every character."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and (text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-")):
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", max(at + 1, free))


def _accounts(text: str):
    """Account numbers: capitals and digits may follow one, so the longest run of whole tokens whose checksum holds counts."""
    free = 0
    for m in _IBAN.finditer(text):
        if m.start() < free:
            continue
        ends = [e.start() for e in _TOKEN_END.finditer(text, m.start(), m.end(1) + 1) if e.start() <= m.end(1)]
        for end in reversed(ends):
            account = text[m.start():end].replace(" ", "")
            if len(account) >= 15 and mod97(account):
                yield m.start(), end
                free = end
                break


def _proposals(text: str):
    """(kind, start, end, confirmed by a checksum) of every span that passes its own test."""
    if "@" in text:
        for start, end in _emails(text):
            yield "email", start, end, False
    if not _DIGIT.search(text):
        return
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            yield "ip", m.start(), m.end(), False
    for m in _CARD.finditer(text):
        if m.end() - m.start() <= 37 and 12 <= len(digits := _NOT_DIGITS.sub("", m[0])) <= 19 and luhn(digits):
            yield "card", m.start(), m.end(), True
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_NOT_DIGITS.sub("", m[0])) <= 15:
                yield "phone", m.start(), m.end(), False
    for start, end in _accounts(text):
        yield "iban", start, end, True
    for m in _NATIONAL_ID.finditer(text):
        yield "national_id", m.start(), m.end(), False


def find_spans(text: str | None) -> list[tuple[int, int, str, float]]:
    """(start, end, kind, score) by start and kind; offsets in code points, end exclusive. Null has none."""
    found = []
    for kind, start, end, confirmed in _proposals(text or ""):
        near = text[max(0, start - CONTEXT_REACH):start]
        score = 0.5 + 0.3 * confirmed + 0.2 * bool(_CONTEXT[kind].search(near))
        if KINDS.index(kind) < BASE_KINDS or score >= ACCEPTED_SCORE:
            found.append((start, end, kind, score))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def redact(text: str, spans: list[tuple[int, int, str, float]]) -> str:
    """The text with each span replaced by its kind in angle brackets; overlapping spans by the first one's."""
    parts, at = [], 0
    for start, end, kind, _ in spans:
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with personal data replaced in ``text``; a null text stays null."""

    def clean(batches):
        for batch in batches:
            texts = [t and redact(t, find_spans(t)) for t in batch.column("text").to_pylist()]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(clean, docs.schema)


def personal_data(docs: DataFrame) -> DataFrame:
    """Counts and positions of personal data in every whole text, one row for each row of ``docs``.

    (doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans): ``spans`` lists kind:start:end, ``base_sha256``
    is the digest of the same list without the kinds that need context. A null text counts as empty.
    """
    schema = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"

    def scan(batches):
        for batch in batches:
            counts, digests, lists = {k: [] for k in KINDS[:BASE_KINDS]}, [], []
            for text in batch.column("text").to_pylist():
                spans = find_spans(text)
                kinds = [kind for _, _, kind, _ in spans]
                for k, column in counts.items():
                    column.append(kinds.count(k))
                base = ",".join(f"{k}:{a}:{b}" for a, b, k, _ in spans if k in counts)
                digests.append(sha256(base.encode()).hexdigest())
                lists.append(",".join(f"{k}:{a}:{b}" for a, b, k, _ in spans))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in counts.values()), pa.array(digests, pa.string()),
                 pa.array(lists, pa.string())], [c.split()[0] for c in schema.split(", ")])

    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(scan, schema)
