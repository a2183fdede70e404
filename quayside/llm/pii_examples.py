"""Synthetic training data for the PII detector, for corpora without labelled spans.

Each text mixes PII values and hard negatives with filler words, optionally preceding a value with a context keyword.
"""

import random
import string
from collections.abc import Iterator

from quayside.llm.pii_candidates import (
    COMMON_TOP_LEVEL_DOMAINS,
    CUES,
    KINDS,
    iban_remainder,
    passes_luhn,
)
from quayside.llm.spans import Span

# Template placeholders: # is a digit, H a hexadecimal digit, W a word, T a top-level domain, O an octet (0-255),
# Y a year, M a month, D a day and I a two-digit card network prefix.
SHAPES = {
    "email": (
        *(
            "W@W.T",
            "W.##@W#.W.T",
            "Wé@W.T",
            "W @ W.T",
            "W[at]W.T",
            "W.W [at] W [dot] T",
        ),
        *("W(at)W(dot)T", "W (at) W.T", "W at W dot T"),
    ),
    "ip": (
        "O.O.O.O",
        "O[.]O[.]O[.]O",
        "O dot O dot O dot O",
        "2HHH:HHH::HHHH:HH",
        "2HHH:HHHH:HHH:H:HHHH:HH:HHHH:HHHH",
    ),
    "card": (
        "I##############",
        "I## #### #### ####",
        "I##-####-####-####",
        "3### ###### #####",
        "3##############",
    ),
    "phone": (
        *(
            "+# (###) ###-####",
            "+## ## #### ####",
            "+## ### ## ###",
            "+###########",
            "(###) ###-####",
        ),
        *(
            "###-###-####",
            "###.###.####",
            "0# ## ## ## ##",
            "0### #######",
            "0## #### ####",
        ),
    ),
    "iban": (
        *("DE00 #### #### #### #### ##", "NO00###########"),
        *("ES00 #### #### #### #### ####", "FR00#######################"),
    ),
    "ssn": ("###-##-####",),
    "other": (
        *(
            "Y-M-D",
            "D.M.Y",
            "M/D/Y",
            "Y-M-D D:##:##",
            "YMD######",
            "Y-Y",
            "1#########",
            "1############",
            "#########",
        ),
        *(
            "978-#-###-#####-#",
            "978##########",
            "#.##.####",
            "##.######",
            "####.##",
            "# ### ###",
            "##.###.###",
        ),
        *(
            "### ### ## ####",
            "## ## ### ## ### ##",
            "Y Y Y Y",
            "###-###",
            "#####-####",
            "HH:HH:HH:HH:HH:HH",
        ),
        *(
            "W-############",
            "0.################",
            "W at W.T",
            "W at W.W",
            "XK##############",
            "########",
        ),
        *("###############", "################", "##################"),
    ),
}
# These formats are ambiguous, so the preceding context keyword determines the label.
AMBIGUOUS_SHAPES = {
    "phone": ("##########", "########", "### ## ###", "###-####"),
    "ssn": ("#########", "### ## ####"),
    "other": (
        "################",
        "############",
        "###-###-####",
        "####-####-####",
        "###-##-####",
        "##########",
    ),
}
# Mastercard, Visa and Discover.
CARD_PREFIXES = (*range(22, 28), *range(40, 50), *range(51, 56), 60, 65)
# Fraction of card numbers given a random check digit to simulate typos.
MISTYPED_CARD_RATE = 0.3


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))


def _random_value(rng: random.Random, kind: str, template: str) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "H": lambda: rng.choice("0123456789abcdef"),
        "W": lambda: _random_word(rng),
        "T": lambda: rng.choice(COMMON_TOP_LEVEL_DOMAINS),
        "O": lambda: str(rng.randrange(256)),
        "Y": lambda: str(rng.randint(1950, 2030)),
        "M": lambda: f"{rng.randint(1, 12):02}",
        "D": lambda: f"{rng.randint(1, 28):02}",
        "I": lambda: str(rng.choice(CARD_PREFIXES)),
    }
    country = template[:2] if kind == "iban" else ""
    value = country + "".join(
        generators[char]() if char in generators else char
        for char in template[len(country) :]
    )
    if kind == "iban":
        return f"{country}{98 - iban_remainder(value):02}{value[4:]}"
    if kind == "card" and rng.random() >= MISTYPED_CARD_RATE:
        payload = "".join(filter(str.isdigit, value[:-1]))
        return value[:-1] + next(
            digit for digit in string.digits if passes_luhn(payload + digit)
        )
    return value


def generate_synthetic_examples(
    n_examples: int = 4000, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield short synthetic texts with their labelled PII spans."""
    rng = random.Random(seed)
    for _ in range(n_examples):
        text, spans = "", []
        for _ in range(rng.randint(1, 3)):
            kind = rng.choices(
                [*KINDS, "other"], [len(templates) + 2 for templates in SHAPES.values()]
            )[0]
            text += "".join(f"{_random_word(rng)} " for _ in range(rng.randrange(6)))
            templates = SHAPES[kind]
            if rng.random() < 0.4:
                text += rng.choice(CUES[kind]) + rng.choice(
                    [" ", ": ", " no. ", " number is "]
                )
                templates += AMBIGUOUS_SHAPES.get(kind, ()) * 3
            value = _random_value(rng, kind, rng.choice(templates))
            if kind != "other":
                spans.append(Span(kind, len(text), len(text) + len(value)))
            text += value + rng.choice([" ", " ", " ", ", ", ". ", "\n", "! "])
        yield text + _random_word(rng), spans
