"""Regex patterns for standard personal data (PII) formats, and synthetic values for training on other formats."""

import re
import string
from collections.abc import Iterator
from random import Random

Span = tuple[str, int, int]

# The email and IP patterns also consume bare prefixes to avoid rescanning them. Only full values capture group 1.
_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"[0-9][0-9]*+(\.[0-9]++\.[0-9]++\.[0-9]++)?"),
    "card": re.compile(r"[0-9]((?:[ -]?[0-9])+)"),
    "phone": re.compile(r"\+([0-9][ ().0-9-]+[0-9])"),
}
KINDS = tuple(_PATTERNS)

# Template placeholders: # is a digit, ~ is a number up to 255, ^ is a hex digit and * is a word from the text.
_PERSONAL_TEMPLATES = {
    "email": (
        "*@*.com",
        "*.*@*.org",
        "*##@*.*.net",
        "*_*@*-*.co.uk",
        "*.##@*#.*.com",
        "*+*@*.io",
    ),
    "ip": ("~.~.~.~", "10.#.#.~", "192.168.#.~"),
    "card": (
        "#" * 16,
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #####-####",
        "+" + "#" * 11,
        "(###) ###-####",
        "###-###-####",
    ),
}
_NON_PERSONAL_TEMPLATES = (
    *(
        "#",
        "##",
        "###",
        "####",
        "######",
        "#.#",
        "#.##.#",
        "v#.#.#",
        "#,###.##",
        "$##.##",
        "##%",
        "+##",
        "# + # = ##",
    ),
    *("(####)", "[##]", "####-##-##", "##/##/####", "##:##", "####-####"),
    *(
        "*##",
        "@*",
        "*.*",
        "*.com",
        "*_*",
        "*-*",
        "(*)",
        "www.*.org/*",
        "^" * 8,
        '"' + "^" * 32 + '"',
        "^" * 40,
    ),
)
# (prefix, suffix) pairs that surround an injected value.
_DELIMITER_PAIRS = (
    *[(" ", "")] * 6,
    (" ", "."),
    (" ", ","),
    ("\n", ""),
    (": ", ".\n"),
    (" <", ">"),
    (' "', '"'),
)


def find_pattern_spans(text: str, checked: bool = True) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each kind as code point spans, ordered by kind and start.

    IP octets must be at most 255, phone numbers must have 8 to 15 digits and card numbers 16 to 19. If ``checked`` is
    true, card numbers must also pass the Luhn check. Invalid matches are dropped without retrying their substrings.
    """
    has_digit = any(digit in text for digit in string.digits)
    for kind, pattern in _PATTERNS.items():
        if "@" in text if kind == "email" else has_digit:
            for match in pattern.finditer(text):
                if match[1] and _is_valid(kind, match[0], checked):
                    yield kind, *match.span()


def _is_valid(kind: str, value: str, checked: bool) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))
    digits = [int(character) for character in reversed(value) if character.isdigit()]
    if kind == "phone":
        return 8 <= len(digits) <= 15
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and not (checked and luhn_sum % 10)


def inject_synthetic_values(
    text: str, rng: Random, spacing: int = 200
) -> tuple[str, list[Span]]:
    """Insert a synthetic value about every ``spacing`` characters and return the new text with all its PII spans.

    About half of the values are PII, some in formats that the patterns miss. The rest are hard negatives that only
    resemble PII. Values are occasionally inserted back to back.
    """
    pattern_spans = sorted(
        find_pattern_spans(text, checked=False), key=lambda span: span[1]
    )
    words = re.findall("[A-Za-z]{2,12}", text) or ["mail"]
    generators = {
        "#": lambda: rng.choice(string.digits),
        "~": lambda: str(rng.randrange(256)),
        "^": lambda: rng.choice("0123456789abcdef"),
        "*": lambda: rng.choice(words),
    }
    parts: list[tuple[str | None, str]] = []
    cursor = 0
    for kind, start, end in [*pattern_spans, (None, len(text), len(text))]:
        if start < cursor:
            continue
        while (
            insert_at := text.find(
                " ", cursor + max(rng.randrange(-spacing // 3, 2 * spacing), 0), start
            )
        ) >= 0:
            injected_kind = rng.choice([*KINDS, *[None] * len(KINDS)])
            template = rng.choice(
                _PERSONAL_TEMPLATES.get(injected_kind, _NON_PERSONAL_TEMPLATES)
            )
            value = "".join(
                generators[character]() if character in generators else character
                for character in template
            )
            prefix, suffix = rng.choice(_DELIMITER_PAIRS)
            parts += [
                (None, text[cursor:insert_at] + prefix),
                (injected_kind, value),
                (None, suffix),
            ]
            cursor = insert_at
        parts += [(None, text[cursor:start]), (kind, text[start:end])]
        cursor = end

    spans, position = [], 0
    for kind, part in parts:
        if kind:
            spans.append((kind, position, position + len(part)))
        position += len(part)
    return "".join(part for _, part in parts), spans
