"""Generate training examples for an unlabelled corpus by injecting synthetic PII and hard negatives into its texts."""

import random
import re
import string
from collections.abc import Iterator
from itertools import cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.frames import hashed_sample
from footfall.llm.pii.features import COMMON_WORDS, CUES, WEAK_CUES
from footfall.llm.pii.rules import Span, luhn_sum
from footfall.llm.text import sanitize_text

# A text and its labelled PII spans.
Example = tuple[str, list[Span]]
# (text segment, PII type) pairs. The type is None for non-PII segments.
Phrase = list[tuple[str, str | None]]

MAX_BACKGROUND_LENGTH = 1000
CUE_PATTERN = re.compile(
    rf"\b(?:{'|'.join(' '.join(CUES.values()).split())})\b", re.IGNORECASE
)

# Templates for synthetic values: 9 is a digit, a is a lowercase letter and A is an uppercase letter.
NAME_SHAPES = ("Aaaa", "Aaaaaa", "Aaaaa Aaaaaaa", "Aaa-Aaaa Aaaaa", "Aaaa Aaaaa Aaaaaa")
INTERNATIONAL_PHONE_SHAPES = (
    "+9 (999) 999-9999",
    "+99 99 9999 9999",
    "+99 999 9999999",
    "+99999999999",
    "+9-999-999-9999",
)
LOCAL_PHONE_SHAPES = (
    "999-9999",
    "999-999-9999",
    "999.999.9999",
    "9999999999",
    "9999/9999999",
    "(999) 999-9999",
)
CARD_SHAPES = (
    "9999999999999999",
    "9999-9999-9999-9999",
    "9999 9999 9999 9999",
    "999999999999999",
)
SECRET_SHAPES = (
    "9a99aa9a" * 5,
    "a9aa9a9a" * 5,
    "A9A99A9A" * 3,
    "aa_Aa9Aa99aA9aaA9",
    "aaaaaaa9",
)
WORD_SECRET_SHAPES = ("aaaaaa", "aaaaaaaaa", "aaaa-aaaaa-aaa", "Aaaaaaaa")
PREFIX_SHAPES = ("aaa ", "aaa ", "Aaaa. ", "Aaaa, ")
SUFFIX_SHAPES = (" aaa", ", aaa", ". Aaaa", "\nAaaa", ", AAAA")
HEADLINE_SHAPES = (
    "AAAAA",
    "AAA AAAA AA",
    "AAAA!! AAA, AAAAA. AA",
    "Aaaa. Aaa. Aa, Aaa",
    "Aaa Aaaa Aa Aaaa Aaa Aaaaa Aaa",
)
MATCH_CONTEXT_SHAPES = (
    "Aaaa aaa.99@aaaa.aaa Aaaaa",
    "Aaa 19.9.99.9 Aaaa",
    "Aaaa +9 (999) 999-9999 Aaa",
)
NUMBER_SHAPES = (
    "9",
    "99",
    "9999",
    "(9999)",
    "+9",
    "9.9",
    "9.99.9",
    "9999-99-99",
    "999999",
    "99999999",
    "9999 99",
    "Aa9",
)


def seed_examples(docs: DataFrame, sample_size: int = 600) -> list[Example]:
    """Generate `sample_size` examples from a hash-based sample of at most that many short corpus texts."""
    short_texts = docs.select(sanitize_text()).filter(
        F.octet_length("text") <= MAX_BACKGROUND_LENGTH
    )
    background_texts = [
        row.text for row in hashed_sample(short_texts, sample_size, "text").collect()
    ] or [""]
    chance = random.Random(0)
    return [
        _inject_pii(text, chance)
        for text in islice(cycle(background_texts), sample_size)
    ]


def _inject_pii(background_text: str, chance: random.Random) -> Example:
    # Replace existing cue words so the background text has no cues pointing to unlabelled PII.
    phrases: list[Phrase] = [
        [(word, None)] for word in CUE_PATTERN.sub("word", background_text).split(" ")
    ]
    for generate_phrases in (
        chance.choice(
            [_person_phrases, _phone_phrases, _card_phrases, _secret_phrases]
        ),
        _hard_negative_phrases,
        _context_only_phrases,
        _benign_cue_phrases,
    ):
        for phrase in generate_phrases(chance):
            padded = [
                (_random_from_shapes(chance, PREFIX_SHAPES), None),
                *phrase,
                (_random_suffix(chance), None),
            ]
            phrases.insert(chance.randint(0, len(phrases)), padded)
    text, spans = "", []
    for phrase in phrases:
        for segment, pii_type in [*phrase, (" ", None)]:
            if pii_type:
                spans.append((pii_type, len(text), len(text) + len(segment)))
            text += segment
    return text, spans


def _person_phrases(chance: random.Random) -> Iterator[Phrase]:
    name = _random_from_shapes(chance, NAME_SHAPES)
    cue = (
        _random_cue(chance, "title", ". ", " ")
        if chance.random() < 0.5
        else _random_cue(chance, "name", " ", ": ", ",\n", " is ")
    )
    yield [cue, (name, "name")]
    for _ in range(chance.choice([0, 1, 2, 6])):
        yield [
            (
                chance.choice(
                    [name, name.split()[0], name.split()[-1], name.split()[-1].upper()]
                ),
                "name",
            )
        ]
    if chance.random() < 0.3:
        yield [(name.split()[-1].lower(), None)]


def _phone_phrases(chance: random.Random) -> Iterator[Phrase]:
    if chance.random() < 0.5:
        number = _random_from_shapes(chance, LOCAL_PHONE_SHAPES)
        yield [
            _random_cue(chance, "phone", " ", ": ", ". ", " me at ", " number is "),
            (number, "phone"),
        ]
    else:
        # The rules miss a phone number that is immediately followed by another number.
        number = _random_from_shapes(chance, INTERNATIONAL_PHONE_SHAPES)
        suffixes = [
            [],
            [(_random_from_shapes(chance, (" 9999999999999999",)), None)],
            [(" ", None), (_random_card_number(chance), "card")],
        ]
        yield [(number, "phone"), *chance.choice(suffixes)]
    if chance.random() < 0.7:
        yield [
            (chance.choice([number.split()[-1], re.sub(r"\D", "", number)]), "phone")
        ]


def _card_phrases(chance: random.Random) -> Iterator[Phrase]:
    if chance.random() < 0.5:
        yield [
            _random_cue(chance, "card", " ", ": ", " number ", " no. "),
            (_random_from_shapes(chance, CARD_SHAPES), "card"),
        ]
        return
    number = _random_card_number(chance)
    yield [
        (_random_from_shapes(chance, ("", "Aaaa ", "9999 ", "99.99 ")), None),
        (number, "card"),
    ]
    if chance.random() < 0.5:
        yield [
            (
                chance.choice([number[1:], f"{(int(number[0]) + 1) % 10}{number[1:]}"]),
                "card",
            )
        ]


def _secret_phrases(chance: random.Random) -> Iterator[Phrase]:
    secret = _random_from_shapes(chance, SECRET_SHAPES)
    yield [
        _random_cue(chance, "secret", " ", ": ", "=", ' = "', " is ", "! "),
        (secret, "secret"),
    ]
    for _ in range(chance.randint(0, 2)):
        yield [(secret, "secret")]


def _context_only_phrases(chance: random.Random) -> Iterator[Phrase]:
    """Generate a name or secret that looks like an ordinary word and is only identifiable by its preceding cue."""
    role = chance.choice(["title", "name", "secret"])
    strong_cue = _random_strong_cue(
        chance, role, *((". ", " ") if role == "title" else (": ", " is "))
    )
    cue = (
        strong_cue
        if role == "title" or chance.random() < 0.6
        else _random_cue(chance, role, ": ", "=", ' = "')
    )
    if role == "secret":
        value = _random_from_shapes(chance, WORD_SECRET_SHAPES)
        pii_type = "secret"
        suffix = ""
    else:
        value = _random_from_shapes(chance, NAME_SHAPES).lower()
        pii_type = "name"
        suffix = chance.choice([",", ".", " and"])
    yield [cue, (value, pii_type), (suffix, None)]
    for _ in range(chance.choice([0, 0, 1, 3])):
        yield [
            (
                chance.choice(
                    [value, value.split()[0], value.split()[-1], value.title()]
                ),
                pii_type,
            )
        ]


def _benign_cue_phrases(chance: random.Random) -> Iterator[Phrase]:
    """Generate cue words in non-PII contexts, followed by words that may be repeated elsewhere in the text."""
    role = chance.choice(["name", "phone", "card", "secret"])
    words = _random_from_shapes(chance, NAME_SHAPES).lower()
    prefixes = [
        _random_cue(chance, role, " ", " ", ", ", ". ", " on ")[0],
        _random_strong_cue(chance, chance.choice(["name", "secret"]), " ", ", ", ". ")[
            0
        ],
        _random_cue(chance, chance.choice(["phone", "card"]), ": ", " is ")[0],
        chance.choice(WEAK_CUES.split()) + chance.choice([" ", ". ", " is "]),
    ]
    yield [(chance.choice(prefixes) + words, None)]
    if chance.random() < 0.5:
        yield [(chance.choice([words, words, words.title()]), None)]
    yield [
        _random_cue(chance, chance.choice(list(CUES)), " ", ": ", " is "),
        (chance.choice(COMMON_WORDS.split()), None),
    ]


def _hard_negative_phrases(chance: random.Random) -> Iterator[Phrase]:
    """Generate hard negatives: PII-like values without a cue, words next to rule matches, and cues without PII."""
    for shapes in (
        NAME_SHAPES + HEADLINE_SHAPES,
        SECRET_SHAPES + CARD_SHAPES + LOCAL_PHONE_SHAPES,
        NUMBER_SHAPES + MATCH_CONTEXT_SHAPES,
    ):
        yield [(_random_from_shapes(chance, shapes), None)]
    yield chance.choice(
        [
            [
                _random_cue(chance, "name", " "),
                (_random_cue(chance, "nobody", "")[0].title(), None),
            ],
            [
                _random_cue(chance, "name", ". ", "! "),
                (_random_from_shapes(chance, NAME_SHAPES), None),
            ],
            [
                _random_cue(
                    chance, chance.choice(["phone", "card", "secret"]), " ", ". "
                ),
                (_random_from_shapes(chance, NAME_SHAPES), None),
            ],
            [
                _random_cue(chance, chance.choice(list(CUES)), " ", ": "),
                (_random_from_shapes(chance, ("9", "99", "9.9", "A9")), None),
            ],
        ]
    )


def _random_suffix(chance: random.Random) -> str:
    """Generate the text after a phrase. It is occasionally a rule match, since different PII types often co-occur."""
    if chance.random() < 0.9:
        return _random_from_shapes(chance, SUFFIX_SHAPES)
    matches = [
        _random_from_shapes(chance, (shape,))
        for shape in ("aaa@aaaa.aaa", "19.9.99.9", INTERNATIONAL_PHONE_SHAPES[0])
    ]
    return f"{chance.choice(',.')} {chance.choice([*matches, _random_card_number(chance)])},"


def _random_card_number(chance: random.Random) -> str:
    digits = _random_from_shapes(chance, ("9" * 15,))
    return digits + str(-luhn_sum(f"{digits}0") % 10)


def _random_cue(chance: random.Random, role: str, *separators: str) -> tuple[str, None]:
    word = chance.choice(CUES[role].split())
    return (
        chance.choice([word, word.title(), word.upper()]) + chance.choice(separators),
        None,
    )


def _random_strong_cue(
    chance: random.Random, role: str, *separators: str
) -> tuple[str, None]:
    word = chance.choice(
        [word for word in CUES[role].split() if word not in WEAK_CUES.split()]
    )
    return chance.choice([word, word.title()]) + chance.choice(separators), None


def _random_from_shapes(chance: random.Random, shapes: tuple[str, ...]) -> str:
    alphabets = {
        "9": string.digits,
        "a": string.ascii_lowercase,
        "A": string.ascii_uppercase,
    }
    return "".join(
        chance.choice(alphabets.get(char, char)) for char in chance.choice(shapes)
    )
