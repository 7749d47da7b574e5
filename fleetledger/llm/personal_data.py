"""PII detection: match candidate spans by pattern, validate them, and adjust their scores using context words."""

import ipaddress
import math
import re
import string
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.batches import map_texts

SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "score": pa.float64(),
        "base": pa.bool_(),
    }
)
SPANS_TYPE = (
    "array<struct<kind: string, start: long, end: long, score: double, base: boolean>>"
)

MIN_SCORE = 0.5

# Context window in characters on each side of a span, and the score adjustment for a context word within it.
CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.3

# English, German, French and Spanish context words that raise the score for each kind of PII.
SUPPORTING_WORDS = {
    "email": {"email", "mail", "contact", "kontakt", "courriel", "correo"},
    "ip": {"ip", "host", "server", "client", "address", "adresse", "dirección"},
    "card": {
        "card",
        "credit",
        "debit",
        "visa",
        "mastercard",
        "amex",
        "karte",
        "kreditkarte",
        "carte",
        "tarjeta",
    },
    "phone": {
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "handy",
        "téléphone",
        "teléfono",
        "móvil",
    },
    "iban": {
        "iban",
        "account",
        "bank",
        "transfer",
        "konto",
        "compte",
        "banque",
        "cuenta",
        "banco",
    },
    "ssn": {"ssn", "social", "security", "taxpayer"},
    "secret": {
        "token",
        "key",
        "apikey",
        "secret",
        "password",
        "passwd",
        "bearer",
        "passwort",
        "passe",
        "contraseña",
    },
}

# Context words that suggest a matched number is a false positive.
OPPOSING_WORDS = {
    "version",
    "build",
    "release",
    "isbn",
    "serial",
    "order",
    "invoice",
    "sku",
    "part",
    "tracking",
}

EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")

# Prefixes of common services' access keys and of JWTs.
KEY_PREFIXES = "AKIA|ASIA|AIza|gh[opsu]_|glpat-|sk-|sk_live_|xox[abp]-|eyJ"

# Minimum Shannon entropy of a secret, in bits per character.
SECRET_ENTROPY_THRESHOLD = 3.0

# Every span contains a match for this pattern, so most texts can skip the full scan.
PREFILTER_PATTERN = f"[0-9@]|{KEY_PREFIXES}"

SpanFinder = Callable[[str], Iterator[tuple[int, int]]]


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float
    base: bool


class Recognizer(NamedTuple):
    """A detection rule for one kind of PII. Spans from a ``base`` recognizer are reported regardless of context."""

    kind: str
    propose: SpanFinder
    confirm: Callable[[str], bool]
    score: float
    base: bool = False


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Validate an IBAN checksum: move the first four characters to the end, map letters to numbers, expect 1 mod 97."""
    return (
        int("".join(str(int(character, 36)) for character in account[4:] + account[:4]))
        % 97
        == 1
    )


def _make_regex_finder(pattern: str, group: int = 0) -> SpanFinder:
    compiled = re.compile(pattern, re.ASCII)
    return lambda text: (match.span(group) for match in compiled.finditer(text))


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Find email spans by scanning backwards from each ``@``. A forward search is quadratic on very long words."""
    min_start = 0
    for domain in EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start()


def _find_ibans(text: str) -> Iterator[tuple[int, int]]:
    """Find candidate IBAN spans, trimming trailing groups until valid, since a match may end in an uppercase word."""
    for match in re.finditer(
        r"[A-Z](?<!\w.)[A-Z]\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        text,
        re.ASCII,
    ):
        found = match.group()
        while " " in found and not _is_iban(found):
            found = found.rpartition(" ")[0]
        yield match.start(), match.start() + len(found)


def _extract_digits(found: str) -> str:
    return re.sub(r"[^0-9]", "", found)


def _is_ipv4(found: str) -> bool:
    octets = (octet.lstrip("0") for octet in found.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(found: str) -> bool:
    try:
        ipaddress.IPv6Address(found)
    except ValueError:
        return False
    return bool(_extract_digits(found))


def _is_card(found: str) -> bool:
    return 14 <= len(digits := _extract_digits(found)) <= 19 and passes_luhn(digits)


def _is_phone(found: str) -> bool:
    return 10 <= len(_extract_digits(found)) <= 15


def _is_iban(found: str) -> bool:
    return 15 <= len(account := found.replace(" ", "")) <= 34 and passes_mod_97(account)


def _is_ssn(found: str) -> bool:
    area, group, serial = map(int, found.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_secret(found: str) -> bool:
    """Return whether a string has high entropy and is not just lowercase words or a number."""
    entropy = -sum(
        n * math.log2(n / len(found)) for n in Counter(found).values()
    ) / len(found)
    return entropy >= SECRET_ENTROPY_THRESHOLD and not re.fullmatch(
        r"[a-z_./-]+|[0-9_./+-]+", found
    )


RECOGNIZERS = (
    Recognizer("email", _find_emails, bool, 0.7, base=True),
    Recognizer(
        "ip",
        _make_regex_finder(r"\d(?<!\d\d)\d*+(?:\.\d++){3}"),
        _is_ipv4,
        0.6,
        base=True,
    ),
    Recognizer(
        "card", _make_regex_finder(r"\d(?:[ -]?\d)++"), _is_card, 0.7, base=True
    ),
    Recognizer(
        "phone", _make_regex_finder(r"\+\d[ ().0-9-]+\d"), _is_phone, 0.6, base=True
    ),
    Recognizer("iban", _find_ibans, _is_iban, 0.7),
    Recognizer(
        "ip",
        _make_regex_finder(
            r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"
        ),
        _is_ipv6,
        0.6,
    ),
    # A card number followed by other digits, such as its expiry date.
    Recognizer(
        "card",
        _make_regex_finder(r"[2-6](?<!\w.)\d{3}([ -]?)\d{4}\1\d{4}\1\d{4}\b"),
        _is_card,
        0.3,
    ),
    # A phone number without its country code.
    Recognizer(
        "phone",
        _make_regex_finder(r"(?<![\w.-])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}\b"),
        _is_phone,
        0.3,
    ),
    Recognizer(
        "phone",
        _make_regex_finder(r"0(?<![\w.-]0)\d(?:[ ./-]?\d){8,11}\b"),
        _is_phone,
        0.3,
    ),
    Recognizer(
        "ssn",
        _make_regex_finder(r"\d(?<![\w-].)\d\d-\d\d-\d{4}(?![\w-])"),
        _is_ssn,
        0.3,
    ),
    Recognizer(
        "secret",
        _make_regex_finder(rf"\b(?:{KEY_PREFIXES})[\w-]{{16,}}+(?:\.[\w-]{{16,}}+)*+"),
        _is_secret,
        0.7,
    ),
    # An assigned value containing a digit. It needs a supporting context word, such as the key name, to be reported.
    Recognizer(
        "secret",
        _make_regex_finder(r"""[=:] ?["']?((?=[\w+/-]{0,40}\d)\w[\w+/-]{15,}+)""", 1),
        _is_secret,
        0.3,
    ),
)
BASE_KINDS = tuple(recognizer.kind for recognizer in RECOGNIZERS if recognizer.base)


def find_personal_data(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Add or replace ``spans``, an array of PII matches with ``kind``, ``start``, ``end``, ``score`` and ``base``.

    Offsets are in code points, and ends are exclusive. Email addresses, IPv4 addresses, card numbers and international
    phone numbers are ``base`` spans: they are always reported if valid, and those of different kinds may overlap.
    IBANs, IPv6 addresses, social security numbers, national phone numbers, cards inside longer numbers and secrets such
    as access keys are reported if they reach ``min_score`` and overlap no other span. Spans are sorted by start offset,
    then by recognizer order.

    Null and empty texts have no spans, duplicate rows are scanned separately, and empty input produces empty output.
    Long texts are scanned in full, in linear time. No shuffle is required.
    """

    def detect_spans(texts: pa.Array) -> pa.Array:
        spans_by_row: list[list[Span]] = [[]] * len(texts)
        for row in np.flatnonzero(pc.match_substring_regex(texts, PREFILTER_PATTERN)):
            spans_by_row[row] = find_pii_spans(texts[row].as_py(), min_score)
        return pa.array(spans_by_row, pa.list_(SPAN_ARROW_TYPE))

    return docs.withColumn("spans", map_texts("text", detect_spans, SPANS_TYPE))


def redact(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``<EMAIL>``, merging overlapping spans and preserving nulls."""

    def redact_text(text: str) -> str:
        parts, cursor = [], 0
        for span in find_pii_spans(text, min_score):
            if span.start >= cursor:
                parts += text[cursor : span.start], f"<{span.kind.upper()}>"
            cursor = max(cursor, span.end)
        return "".join(parts) + text[cursor:]

    redacted = map_texts(
        "text",
        lambda texts: pa.array(map(redact_text, texts.to_pylist()), pa.string()),
        "string",
    )
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), redacted))


def find_pii_spans(text: str, min_score: float = MIN_SCORE) -> list[Span]:
    """Return the PII spans in a single text. See :func:`find_personal_data` for the detection rules."""
    spans, covered = [], bytearray(len(text))
    for kind, find_candidates, validate, initial_score, is_base in RECOGNIZERS:
        for start, end in find_candidates(text):
            if validate(text[start:end]):
                score = round(
                    initial_score
                    + CONTEXT_WEIGHT * _context_vote(text, start, end, kind),
                    2,
                )
                if is_base or (score >= min_score and 1 not in covered[start:end]):
                    spans.append(Span(kind, start, end, score, is_base))
                    covered[start:end] = b"\1" * (end - start)
    return sorted(spans, key=lambda span: span.start)


def _context_vote(text: str, start: int, end: int, kind: str) -> int:
    """Return 1 if a span's context has supporting words, -1 if it has opposing words, and 0 if both or neither."""
    context = f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}"
    words = set(re.findall(r"[^\W_]+", context.lower()))
    return bool(words & SUPPORTING_WORDS[kind]) - bool(words & OPPOSING_WORDS)
