"""All personal data here is made up for the tests."""

import hashlib
import random
import re

import pytest

from tarmac.llm import personal_data

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(map(int, reversed(digits))):
        total += digit if i % 2 == 0 else 2 * digit - 9 * (digit > 4)
    return total % 10 == 0


def searched(text: str) -> list:
    """The base spans by plain searches with the whole patterns."""
    def digits(match):
        return re.sub("[^0-9]", "", match[0])

    found = [("email", m) for m in EMAIL.finditer(text)]
    found += [("ip", m) for m in IP.finditer(text) if all(int(part) <= 255 for part in m[0].split("."))]
    found += [("card", m) for m in CARD.finditer(text) if 13 <= len(digits(m)) <= 19 and luhn(digits(m))]
    found += [("phone", m) for m in PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]
    return [(kind, *m.span()) for kind, m in found]


@pytest.mark.parametrize("alphabet", ["0123456789 -", "01+ ().-", "012.", "a@.-b", "a@.é+1 0-(", "05.5 @x"])
def test_base_spans_equal_a_search(alphabet):
    rng = random.Random(alphabet)
    for _ in range(4000):
        text = "".join(rng.choices(alphabet, k=rng.randint(0, 60)))
        assert [s for s in personal_data.spans(text) if s[0] in personal_data.BASE_KINDS] == searched(text), text


def test_long_runs():
    for text in ("1" * 5_000, "1." * 5_000, "a@" * 5_000, "+1" + " " * 5_000, "a" * 5_000 + "@b.c"):
        assert personal_data.spans(text) == searched(text)


def test_added_kinds():
    text = 'é Token = "a1b2c3d4e5" see https://bob:pw@site.example or http://site.example/users/ann and tokens: 123456'
    added = [(kind, text[a:b]) for kind, a, b in personal_data.spans(text) if kind not in personal_data.BASE_KINDS]
    assert added == [("profile", "https://bob:pw@site.example"), ("profile", "http://site.example/users/ann"),
                     ("account", "a1b2c3d4e5")]
    for clean in ("the account was closed: see the token economy", "password: hunter", "http://site.example/page", ""):
        assert personal_data.spans(clean) == []


@pytest.mark.parametrize(("text", "masked"), [
    ("API key: a1b2c3d4", "API key: <ACCOUNT>"),
    ("\u0130 User ID: ann12345, Customer ID = 00123456", "\u0130 User ID: <ACCOUNT>, Customer ID = <ACCOUNT>"),
    ("IBAN: DE89 3704 0044 0532 0130 00 and more", "IBAN: <ACCOUNT> and more"),
    ("Iban number GB82 WEST 1234 5698 7654 32.", "Iban number <ACCOUNT>."),
    ("account: ES91 2100 0418 4502 0005 1332 BIC ABCD", "account: <ACCOUNT> BIC ABCD"),
    ("iban de89370400440532013000", "iban <ACCOUNT>"),
    ("IBAN: DE88 3704 0044 0532 0130 00", "IBAN: DE88 3704 0044 0532 0130 00"),
])
def test_identifiers_in_any_spelling(text, masked):
    assert personal_data.mask(text) == masked


def test_small_letters_keep_their_places():
    signs = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    assert len(personal_data._small(signs)) == len(signs)


def test_digest_and_redaction(spark):
    rows = [(1, "é mail a.b@c.example now", "x", 4), (2, None, "y", 0), (2, "clean", None, 5), (None, "+1 (555) 555-0100", "z", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string, kind int")
    found = sorted(personal_data.digest(docs).collect(), key=lambda r: (r.doc_id or 0, r.spans))
    assert found[0].spans == "phone:0:17" and found[0].n_phone == 1
    assert found[1].spans == "email:7:20"
    assert found[1].base_sha256 == hashlib.sha256(b"email:7:20").hexdigest()
    assert found[2].base_sha256 == hashlib.sha256(b"").hexdigest()
    masked = {(r.doc_id, r.spans): r.text for r in personal_data.redact(docs).collect()}
    assert masked == {(1, "x"): "é mail <EMAIL> now", (2, "y"): None, (2, None): "clean", (None, "z"): "<PHONE>"}
    assert personal_data.redact(docs.limit(0)).count() == 0
