"""Generate synthetic training examples for an unannotated corpus.

Real text supplies the non-PII tokens. Synthetic names, numbers and keys are injected with and
without context cues, alongside hard negatives. An uncued value differs from a hard negative only
by its skip edge to a distant mention, which forces the CRF to learn from those edges.
"""

import re
from itertools import cycle, filterfalse, islice
from random import Random
from string import ascii_letters, digits

from tillhouse.llm.pii.mentions import COMMON_WORDS, CUES, introduces_value
from tillhouse.llm.pii.patterns import Span, passes_luhn

# A (prefix, value, PII kind) tuple. The kind is None for negatives.
type Phrase = tuple[str, str, str | None]

# Number formats, where each 9 is a digit placeholder.
_FULL_PHONE_FORMATS = (
    "(999) 999-9999",
    "999-999-9999",
    "999.999.9999",
    "99 99 99 99 99",
)
_LOCAL_PHONE_FORMATS = ("999-9999", "9999999", "99999999", "9999999999", "9999 9999999")
_CARD_FORMATS = (
    "9999999999999999",
    "9999 9999 9999 9999",
    "9999-9999-9999-9999",
    "9999 999999 99999",
)
_NON_PII_NUMBER_FORMATS = (
    *("9" * length for length in (1, 2, 3, 4, 4, 5, 6, 9, 11, 12, 13, 21)),
    *(
        "9.9",
        "9.99.9",
        "99.99",
        "999.99",
        "9999-99-99",
        "99.99.9999",
        "9999-9999",
        "9 999 999",
    ),
    *("999-9-99-999999-9", "9999 9999", "99 99 99", "9.9999999", "999.999.999.999"),
)
_LONG_NUMBER_PATTERN = re.compile(r"[0-9](?:\S{6}|[0-9 ]{8})")
_COMMON_WORDS = sorted(COMMON_WORDS.difference(*map(str.split, CUES.values())))
_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]


def generate_synthetic_examples(
    texts: list[str], count: int
) -> list[tuple[str, list[Span]]]:
    """Generate ``count`` annotated examples by cycling through ``texts``.

    Texts containing a long number or code are skipped because it could be unlabelled PII. If no
    usable texts remain, examples are built from an empty string.
    """
    random = Random(0)
    clean_texts = list(filterfalse(_LONG_NUMBER_PATTERN.search, texts))
    return [
        _inject_synthetic_pii(text, random)
        for text in islice(cycle(clean_texts or [""]), count)
    ]


def _inject_synthetic_pii(text: str, random: Random) -> tuple[str, list[Span]]:
    """Insert synthetic phrases between words and return the new text with its PII spans."""
    generators = random.sample(
        [
            _name_phrases,
            _email_phrases,
            _phone_phrases,
            _card_phrases,
            _secret_phrases,
            _ip_phrases,
        ],
        3,
    )
    generators += [
        _lowercase_name_phrases,
        random.choice([_lowercase_secret_phrases, _lowercase_hard_negatives]),
    ]
    phrases = [
        phrase
        for generate in (*generators, _hard_negatives)
        for phrase in generate(random)
    ]
    parts: list[Phrase] = [("", word, None) for word in text.split(" ")]
    for phrase in phrases:
        idx = random.randint(0, len(parts))
        next_word = _random_word(random)
        if phrase[2] != "name" and random.random() < 0.2:
            next_word = next_word.title()
        elif phrase[2] == "name" and phrase[1].islower():
            # A random word here would be indistinguishable from a surname.
            next_word = random.choice(_COMMON_WORDS)
        parts[idx:idx] = [
            ("", _random_word(random), None),
            phrase,
            ("", next_word, None),
        ]
    augmented, spans = "", []
    for prefix, value, kind in parts:
        augmented += prefix
        if kind:
            spans.append(Span(kind, len(augmented), len(augmented) + len(value)))
        augmented += f"{value} "
    return augmented, spans


def _random_word(random: Random) -> str:
    return "".join(random.choices(_SYLLABLES, k=random.randint(2, 4)))


def _random_number(random: Random, *formats: str) -> str:
    number_format = random.choice(formats)
    return "".join(
        random.choice(digits) if char == "9" else char for char in number_format
    )


def _random_code(random: Random, min_length: int) -> str:
    alphabet = random.choice([digits + "abcdef", digits + ascii_letters])
    length = random.choice([min_length, 12, 20, 32, 40])
    return "".join(random.choices(alphabet, k=length - 2)) + _random_number(
        random, "a9", "9f"
    )


def _random_cue(random: Random, cue: str) -> str:
    word = random.choice(CUES[cue].split())
    return random.choice([word, word.title()]) + random.choice(
        [" ", ". ", ": ", " is "]
    )


def _random_cue_prefix(random: Random, *cues: str, announcing: bool) -> str:
    """Sample a cue prefix. ``announcing`` sets whether it introduces a value ("password is")."""
    while True:
        prefix = _random_cue(random, random.choice(cues))
        word = re.match(r"\w+", prefix)[0]
        if introduces_value(word, prefix.removeprefix(word)) == announcing:
            return prefix


def _repeat_phrases(
    random: Random, value: str, kind: str | None, prefix: str = ""
) -> list[Phrase]:
    return [(prefix, value, kind)] * random.choice([0, 1, 1, 2, 3, 8])


def _name_phrases(random: Random) -> list[Phrase]:
    first = _random_word(random).title()
    last = _random_word(random).title()
    prefix = _random_cue(random, random.choice(["title", "naming"]))
    repeated_name = random.choice([last, last, last, last.upper()])
    anchor = prefix, random.choice([last, f"{first} {last}"]), "name"
    return [
        anchor,
        *_repeat_phrases(random, repeated_name, "name", random.choice(["", ". "])),
    ]


def _email_phrases(random: Random) -> list[Phrase]:
    first = _random_word(random)
    last = _random_word(random)
    username = first + _random_number(random, "9", "99")
    local_part, related_phrases = random.choice(
        [
            (
                f"{first}.{last}",
                _repeat_phrases(random, f"{first} {last}".title(), "name"),
            ),
            (f"{first}.{last}", _repeat_phrases(random, last.title(), "name")),
            (username, _repeat_phrases(random, username, "name")),
            # Role addresses such as sales@ use an ordinary word rather than a name.
            (first, [("", first, None), *_repeat_phrases(random, first.title(), None)]),
            (first, _repeat_phrases(random, first.title(), None, ". ")),
        ]
    )
    return [
        ("", f"{local_part}@{_random_word(random)}.example", "email"),
        *related_phrases,
    ]


def _phone_phrases(random: Random) -> list[Phrase]:
    local = _random_number(random, *_LOCAL_PHONE_FORMATS)
    subscriber = _random_number(random, "999-9999", "9999999")
    prefix = _random_number(random, "+9 (999) ", "+99 999 ", "+9-999-")
    repeated_number = random.choice([subscriber, subscriber.replace("-", "")])
    return random.choice(
        [
            [
                (_random_cue(random, "phone"), local, "phone"),
                *_repeat_phrases(random, local, "phone"),
            ],
            [
                ("", prefix + subscriber, "phone"),
                *_repeat_phrases(random, repeated_number, "phone"),
            ],
            [
                (
                    random.choice(["", _random_cue(random, "phone")]),
                    _random_number(random, *_FULL_PHONE_FORMATS),
                    "phone",
                )
            ],
        ]
    )


def _card_phrases(random: Random) -> list[Phrase]:
    """Generate card numbers. About half fail the Luhn check, as mistyped ones are still PII."""
    number = _random_number(random, *_CARD_FORMATS)
    require_valid = random.random() < 0.5
    while require_valid and not passes_luhn(number.replace(" ", "").replace("-", "")):
        number = _random_number(random, *_CARD_FORMATS)
    return [
        (random.choice(["", "", _random_cue(random, "card")]), number, "card")
    ] * random.randint(1, 2)


def _secret_phrases(random: Random) -> list[Phrase]:
    value = _random_code(random, 7)
    return [
        (_random_cue(random, "secret"), value, "secret"),
        *_repeat_phrases(random, value, "secret"),
    ]


def _ip_phrases(random: Random) -> list[Phrase]:
    return [("", ".".join(str(random.randrange(256)) for _ in range(4)), "ip")]


def _lowercase_name_phrases(random: Random) -> list[Phrase]:
    first = _random_word(random)
    last = _random_word(random)
    title_prefix, naming_prefix = (
        _random_cue_prefix(random, cue, announcing=True) for cue in ("title", "naming")
    )
    anchor = random.choice(
        [
            (random.choice([title_prefix, naming_prefix]), last, "name"),
            (naming_prefix, f"{first} {last}", "name"),
            (title_prefix, random.choice([last, f"{first} {last}"]).title(), "name"),
            ("", f"{first}.{last}@{_random_word(random)}.example", "email"),
        ]
    )
    return [
        anchor,
        *_repeat_phrases(random, random.choice([last, last.title()]), "name"),
    ]


def _lowercase_secret_phrases(random: Random) -> list[Phrase]:
    prefix = _random_cue_prefix(random, "secret", announcing=True)
    value, kind = random.choice(
        [(_random_word(random), "secret"), (random.choice(_COMMON_WORDS), None)]
    )
    return [(prefix, value, kind), *_repeat_phrases(random, value, kind)]


def _lowercase_hard_negatives(random: Random) -> list[Phrase]:
    word = _random_word(random)
    local_part = random.choice([_random_word(random), "sales", "info"])
    return [
        (_random_cue_prefix(random, *CUES, announcing=False), word, None),
        *_repeat_phrases(random, word, None),
        (
            _random_cue_prefix(random, "title", "naming", announcing=True),
            random.choice(_COMMON_WORDS),
            None,
        ),
        (
            "",
            f"{local_part}{_random_number(random, '', '.99')}@{_random_word(random)}.example",
            "email",
        ),
        *_repeat_phrases(random, local_part, None),
    ]


def _hard_negatives(random: Random) -> list[Phrase]:
    word = _random_word(random)
    number = _random_number(random, *_NON_PII_NUMBER_FORMATS)
    value = random.choice(
        [_random_number(random, *_LOCAL_PHONE_FORMATS), _random_code(random, 3), number]
    )
    any_cue = _random_cue(random, random.choice(list(CUES)))
    incidental_cue = _random_cue_prefix(random, *CUES, announcing=False)
    non_name_cue = _random_cue(
        random, random.choice(["secret", "phone", "card", "harmless"])
    )
    words = random.choices(
        [_random_word(random) for _ in range(6)], k=random.choice([2, 3, 4, 12])
    )
    heading = random.choice([str.title, str.upper])(
        random.choice([" ", " ", ", "]).join(words)
    )
    return [
        ("", heading, None),
        ("", _random_number(random, *_NON_PII_NUMBER_FORMATS), None),
        (random.choice(["", "", _random_cue(random, "harmless")]), value, None),
        *_repeat_phrases(random, value, None),
        *random.choice(
            [
                [(any_cue, _random_number(random, "9", "99", "9999", "9.9"), None)],
                [
                    (incidental_cue, word.title(), None),
                    ("", word, None),
                    ("", word.title(), None),
                ],
                [
                    (non_name_cue, word.title(), None),
                    *_repeat_phrases(random, word.title(), None),
                ],
                _repeat_phrases(random, f"{word} {_random_word(random)}".title(), None),
            ]
        ),
    ]
