"""Personal data: patterns propose spans, checksums confirm them, context words adjust the score."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from editquiz.llm.text import chunks

KINDS = ("email", "ip", "card", "phone", "iban")
#: Kinds that are found in most corpora.
COMMON = KINDS[:4]
#: Characters on either side of a span that are searched for context words.
CONTEXT = 60

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b")
DIGITS = re.compile(r"[0-9]")

FOR = {
    "email": re.compile(r"(?i)\b(e-?mail|contact|write to|reach)\b"),
    "ip": re.compile(r"(?i)\b(ip|address|host|server|login)\b"),
    "card": re.compile(r"(?i)\b(card|visa|mastercard|amex|credit|debit|cvv|payment)\b"),
    "phone": re.compile(r"(?i)\b(phone|tel|call|mobile|fax|whatsapp)\b"),
    "iban": re.compile(r"(?i)\b(iban|account|bank|transfer|konto|compte|cuenta)\b"),
}
AGAINST = re.compile(r"(?i)\b(example|sample|order|invoice|isbn|serial|version|part no|tracking)\b")
#: Scores before context: a checksum makes a match far likelier than its form alone.
BASE_SCORE = {"email": 0.8, "ip": 0.5, "card": 0.7, "phone": 0.6, "iban": 0.8}


def luhn_valid(digits: str) -> bool:
    """The checksum of payment card numbers."""
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def iban_valid(account: str) -> bool:
    """The mod-97 checksum of international bank account numbers."""
    compact = account.replace(" ", "")
    return 15 <= len(compact) <= 34 and int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of local part, @ and a domain with a dot; looks only around each @, so it takes linear time."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL_PART))
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
        free = found.end() if found else at + 1
        at = text.find("@", free)


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    found = IBAN.search(text)
    while found:
        account = found.group()
        while account and not iban_valid(account):  # words in capitals may follow the number
            account = account.rpartition(" ")[0]
        if account:
            yield found.start(), found.start() + len(account)
        # A code in capitals may come before the number, so a failed match is searched, too.
        found = IBAN.search(text, found.start() + max(1, len(account)))


def find_personal_data(text: str) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of every confirmed span, by kind and start; positions count characters."""
    spans = [("email", *span) for span in _emails(text)]
    if DIGITS.search(text):
        spans += [("ip", *m.span()) for m in IP.finditer(text) if all(int(part[-4:]) <= 255 and not part[:-4].strip("0") for part in m.group().split("."))]
        for m in CARD.finditer(text):
            digits = m.group().replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and luhn_valid(digits):
                spans.append(("card", *m.span()))
        spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(DIGITS.findall(m.group())) <= 15]
        spans += [("iban", *span) for span in _ibans(text)]
    out = []
    for kind, start, end in spans:
        around = text[max(0, start - CONTEXT) : start] + " " + text[end : end + CONTEXT]
        score = BASE_SCORE[kind] + 0.2 * bool(FOR[kind].search(around)) - 0.4 * bool(AGAINST.search(around))
        out.append((kind, start, end, round(min(1.0, max(0.0, score)), 2)))
    return out


def scan_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's personal data: (id, spans), spans an array of (kind, start, end, score).

    Emails, IP addresses, phone numbers, card numbers that pass the Luhn check
    and bank accounts that pass the mod-97 check are always reported; the words
    around them change only their score.  A null or empty text has no spans,
    and an empty table gives an empty result.
    One row per input row, repeated rows included; other columns are ignored.
    """
    source = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            found = [[dict(zip(("kind", "start", "end", "score"), s, strict=True)) for s in find_personal_data(t or "")] for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.list_(span))], [id_col, "spans"])

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(scan, f"`{id_col}` {kind}, spans array<struct<kind:string,start:bigint,end:bigint,score:double>>")
