"""A small labelled dataset for bootstrapping the PII tagger.

All data is synthetic: random values in common PII formats and similar-looking non-PII numbers,
mixed with filler words. Add labelled rows from your own corpus to train the tagger on its formats.
"""

from __future__ import annotations

import random
import re
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gpumeter.llm.pii import SPANS_SCHEMA
from gpumeter.llm.shapes import CUES
from gpumeter.runtime import create_dataframe

# Each placeholder in a template is replaced by one random character from its alphabet.
_PLACEHOLDER_ALPHABETS = {
    "#": digits,
    "^": ascii_uppercase,
    "~": ascii_lowercase,
    "%": digits + "abcdef",
    "&": digits + ascii_uppercase,
    "*": digits + ascii_letters,
}

_WORD_TEMPLATE = "^~~~~~"

# Context prefixes and value templates for each PII type.
_PII_TEMPLATES = {
    "email": (
        ("", "", "write to ", "Email: "),
        (
            "~~~~@~~~~~.~~~",
            "~~~~.~~~~~@~~~~.~~",
            "~~~~~.##@~~~~#.~~~~~~~.~~~",
            "~~~~ [at] ~~~~~ [dot] ~~~",
            "~~~~.~~~ (at) ~~~~~ (dot) ~~~",
        ),
    ),
    "ip": (
        ("", "from "),
        ("%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%", "####:~~#::%%%%:%%%:%%%%"),
    ),
    "card": (
        ("", "", "card "),
        (
            "#" * 16,
            "#" * 15,
            "#### #### #### ####",
            "####-####-####-####",
            "#### ###### #####",
        ),
    ),
    "phone": (
        ("", "", "call ", "Tel. ", "Phone: "),
        (
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "+# (###) ###-####",
            "+## ## #### ####",
            "+###########",
        ),
    ),
    "national_id": (("", "SSN ", "number "), ("###-##-####",)),
    "name": (
        (
            "Mr. ",
            "Mrs. ",
            "Ms ",
            "Dr. ",
            "Frau ",
            "Dear ",
            "my name is ",
            "Name: ",
            "signed by ",
        ),
        (
            _WORD_TEMPLATE,
            f"{_WORD_TEMPLATE} {_WORD_TEMPLATE}",
            f"{_WORD_TEMPLATE} {_WORD_TEMPLATE}",
            f"{_WORD_TEMPLATE} {_WORD_TEMPLATE}-{_WORD_TEMPLATE}",
        ),
    ),
    "address": (
        ("", "at ", "lives at "),
        tuple(
            f"{number} {name} {street}"
            for number in ("#", "##", "###", "####")
            for name in (_WORD_TEMPLATE, f"{_WORD_TEMPLATE} {_WORD_TEMPLATE}")
            for street in ("Street", "Road", "Ave")
        ),
    ),
    "secret": (
        ('token = "', 'api_key = "', "password: ", "Bearer ", "secret = "),
        ("%" * 40, "%" * 32, "#" + "*" * 23, "#" + "*" * 39, "#^" + "*" * 10),
    ),
}
_STANDALONE_SECRET_TEMPLATES = (
    "^^^^#" + "&" * 15,
    "password=" + "%" * 18,
    "token=#" + "*" * 30,
)

_NON_PII_TEMPLATES = (
    *("#" * size for size in range(1, 9)),
    *(
        "#.#",
        "#.#.#",
        "v#.##.#",
        "##.##",
        "$#,###.##",
        "##,###",
        "##:##",
        "##:##:##",
        "(####)",
    ),
    *(
        "####-##-##",
        "##/##/####",
        "##.##.####",
        "####-####",
        "###-###",
        "#### ####",
        "^#",
        "#~~",
    ),
    *(
        "###.###.#.##",
        "##.###.###.###",
        "###.##.###.#",
        "###-#-##-######-#",
        "^^-^^ #.#",
        "~ = ##",
    ),
    *(
        "commit " + "%" * 40,
        "checksum " + "%" * 32,
        "%" * 7,
        "~~~~=#",
        "https://~~~~.~~~/~~/###",
    ),
    *(
        f"{_WORD_TEMPLATE} {_WORD_TEMPLATE}",
        f"{_WORD_TEMPLATE} {_WORD_TEMPLATE} {_WORD_TEMPLATE}",
        f"## {_WORD_TEMPLATE} ####",
        f"#### {_WORD_TEMPLATE} {_WORD_TEMPLATE}",
    ),
    *("|", "-", "=", "~~~-~~~~", "~~~'~", f"version #. {_WORD_TEMPLATE} ~~~"),
)
_SUFFIXES = ("",) * 14 + (
    ".",
    ".",
    ",",
    ",",
    ";",
    ":",
    "?",
    "!!",
    "###",
    "$$$",
    "%%%",
    "&&&",
    "***",
)


def generate_synthetic_examples(
    spark: SparkSession, rows: int = 1200, seed: int = 0
) -> DataFrame:
    """Generate a DataFrame of ``text`` and labelled ``spans``, deterministic for a given seed."""
    rng = random.Random(seed)
    examples = [_generate_example(rng) for _ in range(rows)]
    return create_dataframe(
        spark, examples, StructType.fromDDL(f"text string, spans {SPANS_SCHEMA}")
    )


def _fill_template(template: str, rng: random.Random) -> str:
    return re.sub(
        r"[#^~%&*]",
        lambda match: rng.choice(_PLACEHOLDER_ALPHABETS[match[0]]),
        template,
    )


def _generate_filler_words(rng: random.Random) -> list[str]:
    """Generate mixed-case filler, including repeated words and cue words not followed by PII."""
    words = []
    for _ in range(rng.randrange(7)):
        draw = rng.random()
        if draw < 0.15:
            word = _fill_template(rng.choice(_NON_PII_TEMPLATES), rng)
        elif draw < 0.3:
            cue = rng.choice(list(CUES))
            word = rng.choice(CUES[cue].split())
            word = word.title() if cue not in ("title", "name") and draw < 0.2 else word
        else:
            word = _fill_template(
                rng.choice(
                    ("~~~~", "~~~~", "~~~~", _WORD_TEMPLATE, _WORD_TEMPLATE, "^^^^")
                ),
                rng,
            )
        words += [word + rng.choice(_SUFFIXES)] * (5 if rng.random() < 0.03 else 1)
    return words


def _generate_example(rng: random.Random) -> tuple[str, list[tuple[str, int, int]]]:
    if rng.random() < 0.3:
        return " ".join(_generate_filler_words(rng) + _generate_filler_words(rng)), []
    kind = rng.choice(list(_PII_TEMPLATES))
    prefix, value = map(rng.choice, _PII_TEMPLATES[kind])
    if kind == "secret" and rng.random() < 0.4:
        prefix = ""
        value = rng.choice(_STANDALONE_SECRET_TEMPLATES)
    before = " ".join([*_generate_filler_words(rng), prefix])
    value = _fill_template(value, rng)
    after = " ".join(
        [
            '"' * prefix.endswith('"') + rng.choice(_SUFFIXES),
            *_generate_filler_words(rng),
        ]
    )
    return before + value + after, [(kind, len(before), len(before) + len(value))]
