"""Personal data in texts: cheap anchors found in one pass, then grown into spans by small parsers.

An Aho-Corasick automaton finds every at-sign, plus sign, digit, scheme and word that announces an
identifier. At each anchor a parser of its kind expands to the left and right, and checks what it
finds. Kinds, in the order of results:

* ``email``: a local part, ``@`` and a domain of two labels or more.
* ``ip``: four numbers up to 255 joined by dots.
* ``card``: 13 to 19 digits, single spaces or hyphens between them, with a right Luhn check digit.
* ``phone``: ``+`` and 9 to 15 digits, with spaces, hyphens, dots and brackets between them.
* ``profile``: a web address that carries a user's name.
* ``account``: an identifier with a digit after a word like ``token``, ``iban`` or ``password``, in any
  mix of capitals and small letters. An IBAN with right check digits may be written in groups.

Within a kind, spans are leftmost and don't overlap; a match that fails its check is passed over
whole. Offsets count code points, the end is exclusive. A null text has no spans. Ids may be null or
repeat; other columns are kept by ``redact`` and not read by ``find``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import documents

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "profile", "account")
SCHEMES = ("http://", "https://", "ftp://", "ssh://")
#: Words that announce an identifier.
CUES = ("token", "secret", "password", "passwd", "api_key", "apikey", "api key", "access_key", "account", "acct",
        "iban", "ssn", "passport", "username", "user id", "user_id", "customer id", "customer_id")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGITS = re.compile(r"[0-9]+")
FOUR_PARTS = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
DIGIT_CHAIN = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
PROFILE = re.compile(r"[a-z]+://(?:[^\s/@<>\"']+@[A-Za-z0-9.-]+|[A-Za-z0-9.-]+/(?:~|@|(?:u|user|users|profile|in)/)"
                     r"[A-Za-z0-9._-]+)", re.IGNORECASE)
BETWEEN = r"(?i:[ \t]+(?:is|no\.?|number|code))?[ \t]*"
IDENTIFIER = re.compile(BETWEEN + r"[:=#][ \t]*[\"']?([A-Za-z0-9][A-Za-z0-9_-]{5,})")
GROUPED = "[{0}]{{2}}[0-9]{{2}}(?:[ -]?[{0}0-9]{{4}}){{2,7}}(?:[ -]?[{0}0-9]{{1,3}})?"
IBAN = re.compile(f"{BETWEEN}[:=#]?[ \\t]*[\"']?({GROUPED.format('A-Z')}|{GROUPED.format('a-z')})(?![A-Za-z0-9])")
#: Characters of the shortest IBAN.
LEAST_IBAN = 15

Span = tuple[str, int, int]


@lru_cache(maxsize=1)
def _anchors():
    """The automaton for texts in small letters; each anchor's value is its kind and length."""
    import ahocorasick

    found = ahocorasick.Automaton()
    for sign, kind in (("@", "email"), ("+", "phone"), *((digit, "number") for digit in "0123456789")):
        found.add_word(sign, (kind, 1))
    for words, kind in ((SCHEMES, "profile"), (CUES, "account")):
        for word in words:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def _small(text: str) -> str:
    """The text in small letters, each at its old place: only the dotted capital I would become two characters."""
    return text.replace("\u0130", "i").lower()


def spans(text: str) -> list[Span]:
    """All spans of a text, by kind and then by start."""
    found: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    passed = dict.fromkeys(KINDS, 0)  # for each kind, where its next span may start
    for last, (anchor, length) in _anchors().iter(_small(text)):
        start = last + 1 - length
        for kind, parse in _PARSERS[anchor]:
            if start >= passed[kind]:
                span, passed[kind] = parse(text, start, last + 1, passed[kind])
                if span:
                    found[kind].append((kind, *span))
    return [span for kind in KINDS for span in found[kind]]


# Each parser takes the text, the anchor's start and end and the first free position. It returns the
# span or None, and the position from which the kind's next span may start.


def _email(text: str, at: int, after: int, free: int):
    start = at
    while start > free and text[start - 1] in LOCAL:
        start -= 1
    domain = DOMAIN.match(text, after)
    return ((start, domain.end()), domain.end()) if domain and start < at else (None, free)


def _ip(text: str, start: int, after: int, free: int):
    match = FOUR_PARTS.match(text, start)
    if not match:
        return None, DIGITS.match(text, start).end()
    small = all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split("."))
    return match.span() if small else None, match.end()


def _card(text: str, start: int, after: int, free: int):
    match = DIGIT_CHAIN.match(text, start)
    if not match:
        return None, after
    digits = match[0].replace(" ", "").replace("-", "")
    return match.span() if 13 <= len(digits) <= 19 and _luhn(digits) else None, match.end()


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _phone(text: str, start: int, after: int, free: int):
    match = PHONE.match(text, start)
    if not match:
        return None, after
    return match.span() if 9 <= sum(c.isdigit() for c in match[0]) <= 15 else None, match.end()


def _profile(text: str, start: int, after: int, free: int):
    match = PROFILE.match(text, start)
    return (match.span(), match.end()) if match else (None, after)


def _account(text: str, start: int, after: int, free: int):
    if start and (text[start - 1].isalnum()):
        return None, free
    match = IBAN.match(text, after)
    end = match and _iban_end(text, *match.span(1))
    if end:
        return (match.start(1), end), end
    match = IDENTIFIER.match(text, after)
    if not match or not any("0" <= c <= "9" for c in match[1]):
        return None, free
    return match.span(1), match.end()


def _iban_end(text: str, start: int, end: int) -> int | None:
    """Where the longest run of groups with right check digits ends; a word after an IBAN can look like a group."""
    while end - start >= LEAST_IBAN:
        signs = text[start:end].replace(" ", "").replace("-", "")
        if len(signs) >= LEAST_IBAN and int("".join(str(int(c, 36)) for c in signs[4:] + signs[:4])) % 97 == 1:
            return end
        end = max(text.rfind(" ", start, end), text.rfind("-", start, end))
    return None


_PARSERS = {"email": [("email", _email)], "phone": [("phone", _phone)], "number": [("ip", _ip), ("card", _card)],
            "profile": [("profile", _profile)], "account": [("account", _account)]}


def find(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``, an array of (kind, start, end), of every whole text."""
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in documents.slices(batches):
            rows = [[dict(zip(("kind", "start", "end"), span)) for span in spans(text)]
                    for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(kind))],
                                             ["doc_id", "spans"])

    return documents.id_and_text(docs).mapInArrow(
        run, "doc_id long, spans array<struct<kind string, start long, end long>>")


def mask(text: str) -> str:
    """The text with each span replaced by its kind in capitals, like ``<EMAIL>``.

    Of spans that overlap, the one that starts first gives the name, the longer one at a tie.
    """
    parts, done = [], 0
    for kind, start, end in sorted(spans(text), key=lambda span: (span[1], -span[2])):
        if start >= done:
            parts += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def redact(docs: DataFrame) -> DataFrame:
    """The same rows and columns with personal data in ``text`` masked; a null text stays null."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in documents.slices(batches):
            at = batch.schema.get_field_index("text")
            texts = [None if text is None else mask(text) for text in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)


def digest(docs: DataFrame) -> DataFrame:
    """Per document: how many spans it has of each base kind, their SHA-256, and all spans as text.

    Spans are written ``kind:start:end`` and joined by commas.
    """
    def joined(found: Column) -> Column:
        return F.concat_ws(",", F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return find(docs).select(
        "doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(joined(of(*BASE_KINDS)).cast("binary"), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def document_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return digest(documents.read(spark, tables_dir))
