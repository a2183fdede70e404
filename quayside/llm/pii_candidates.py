"""PII candidate generation: strict base rules, high-recall patterns and feature extraction."""

import re
from collections.abc import Iterator

from quayside.llm.spans import Span

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "ssn")
CONTEXT_CHARS = 32

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only start mid-token where the previous one ended. The lookbehind avoids rescanning long tokens.
NEXT_EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])" + EMAIL.pattern)
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

NUMBER_GENERATORS = [
    (kind, re.compile(rf"(?<![0-9A-Za-z]){pattern}(?![0-9A-Za-z])"))
    for kind, pattern in [
        ("ip", r"[0-9]{1,3}(?:(?:\.|\[\.\]| dot )[0-9]{1,3}){3}"),
        ("ip", r"[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}"),
        ("card", r"[0-9]{12,19}"),
        ("card", r"[0-9]{4}([ .-])[0-9]{4,6}\1[0-9]{4,5}(?:\1[0-9]{4})?"),
        (
            "phone",
            r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})[ .-]?[0-9]{3,4}[ .-]?[0-9]{4}",
        ),
        ("phone", r"\+?[0-9]{1,5}(?:[ ./-][0-9]{2,8}){1,5}"),
        ("iban", r"[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9]{1,3})?"),
        ("ssn", r"[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}"),
    ]
]
AT = r"(?:@|\[at\]|\(at\)| at )"
DOT = r"(?:\.| ?[\[(]dot[\])] ?| dot )"
DOMAIN = re.compile(rf"{AT} ?(?:[\w-]{{1,63}}{DOT}){{1,5}}[^\W\d_]{{2,24}}\b")
MAILBOX = re.compile(r"[\w.%+-]{1,64} ?\Z")

# Context keywords for each PII kind. Those under "other" indicate non-PII numbers.
CUES = {
    "email": ("email", "mail", "contact", "write", "correo", "courriel"),
    "ip": ("ip", "host", "client", "login"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "ssn": ("ssn", "social", "taxpayer"),
    "other": (
        "order",
        "invoice",
        "isbn",
        "version",
        "serial",
        "tracking",
        "timestamp",
        "total",
        "page",
        "sku",
        "see",
    ),
}
COMMON_TOP_LEVEL_DOMAINS = (
    "com",
    "org",
    "net",
    "edu",
    "gov",
    "io",
    "de",
    "es",
    "fr",
    "no",
    "uk",
)
DATE = re.compile(
    r"(?:19|20)[0-9]{2}([ ./-]?)[01][0-9]\1[0-3][0-9]|[0-3]?[0-9][./-][0-3]?[0-9][./-](?:19|20)[0-9]{2}"
)
DIGITS = re.compile(r"[0-9]+")
LETTERS = re.compile(r"[^\W\d_]+")


def passes_luhn(digits: str) -> bool:
    """Return whether a card number has a valid Luhn checksum."""
    doubled = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the IBAN's mod-97 remainder, which is 1 if its check digits are valid."""
    return (
        int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4] if char != " "))
        % 97
    )


def _is_octet(digits: str) -> bool:
    return len(significant := digits.lstrip("0")) <= 3 and int(significant or 0) <= 255


def find_base_spans(text: str) -> Iterator[Span]:
    """Yield PII spans identified by format alone: the leftmost matches of each kind, skipping any that fail validation."""
    if "@" in text:
        position = 0
        while match := EMAIL.match(text, position) or NEXT_EMAIL.search(text, position):
            yield Span("email", match.start(), position := match.end())
    if not DIGITS.search(text):
        return
    for match in IP.finditer(text):
        if all(map(_is_octet, match[0].split("."))):
            yield Span("ip", *match.span())
    for match in CARD.finditer(text):
        if 12 <= len(digits := "".join(DIGITS.findall(match[0]))) <= 19 and passes_luhn(
            digits
        ):
            yield Span("card", *match.span())
    for match in PHONE.finditer(text):
        if 9 <= sum(map(len, DIGITS.findall(match[0]))) <= 15:
            yield Span("phone", *match.span())


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield all candidate PII spans. Candidates may overlap, and many are false positives."""
    for domain in DOMAIN.finditer(text):
        if mailbox := MAILBOX.search(text, max(domain.start() - 65, 0), domain.start()):
            yield Span("email", mailbox.start(), domain.end())
    if DIGITS.search(text):
        for kind, pattern in NUMBER_GENERATORS:
            for match in pattern.finditer(text):
                if match.end() - match.start() >= 7:
                    yield Span(kind, *match.span())


def _format_features(kind: str, value: str) -> list[float]:
    digit_groups = DIGITS.findall(value) or [""]
    words = LETTERS.findall(value) or [""]
    digits = "".join(digit_groups)
    sizes = [len(group) for group in digit_groups]
    return [
        *(kind == other for other in KINDS),
        *(
            len(value),
            len(digits),
            sum(map(len, words)),
            len(digit_groups),
            sizes[0],
            sizes[-1],
            min(sizes),
            max(sizes),
        ),
        *map(value.count, (" ", "-", ".", "(", "[", "+", ":", "::", "/", "@", "dot")),
        int(digits[:1] or -1),
        passes_luhn(digits),
        kind == "iban" and iban_remainder(value) == 1,
        all(map(_is_octet, digit_groups)),
        bool(DATE.match(value)),
        words[-1].lower() in COMMON_TOP_LEVEL_DOMAINS,
    ]


def _adjacency_score(adjacent_chars: str) -> int:
    """Score how strongly two adjacent characters (nearest first) suggest a span is part of a longer number or name."""
    if adjacent_chars[:1] in ("+", "(", ")"):
        return 3
    if adjacent_chars[:1] in tuple("-./:_#=,") and adjacent_chars[1:].isalnum():
        return 2
    return int(adjacent_chars[1:].isdigit() or adjacent_chars[1:] == ")")


def features(text: str, span: Span) -> list[float]:
    """Build a feature vector from a span's format and surrounding context."""
    before = text[max(span.start - CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + CONTEXT_CHARS]
    preceding_words = LETTERS.findall(before.lower())[::-1]
    return [
        *_format_features(span.kind, text[span.start : span.end]),
        *(
            next(
                (
                    distance
                    for distance, word in enumerate(preceding_words)
                    if word in cues
                ),
                CONTEXT_CHARS,
            )
            for cues in (CUES[span.kind], CUES["other"])
        ),
        _adjacency_score(before[:-3:-1]),
        _adjacency_score(after[:2]),
    ]
