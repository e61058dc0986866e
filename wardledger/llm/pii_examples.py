"""Synthetic training data for the PII model, for teams that don't have labelled data yet.

All lines come from a seeded generator. The model only uses word shapes, so the words don't need to be meaningful.
"""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from wardledger.operators.frames import create_small_df

EXAMPLE_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)

# Format templates for each PII kind. # is a digit, W a word, T a top-level domain, O an octet, H a hex digit, A an
# alphanumeric character, and {n} repeats the preceding placeholder n times.
FORMATS = {
    "email": (
        "W@W.T",
        "W.W@W.T",
        "W##@W.W.T",
        "W.##@W#.W.T",
        "W_W@W-W.T",
        "W+W@W.T.T",
        "W.W.####@W.T",
        "W [at] W [dot] T",
        "W.W(at)W.T",
        "W at W dot T",
        "W.W at W dot T",
        "W @ W.T",
    ),
    "ip": (
        "O.O.O.O",
        "O.O.O.O",
        "2001:db8:H{4}:H{4}:H{4}:H{4}:H{3}:H{4}",
        "2001:db8::H{4}:H{4}",
    ),
    "card": (
        "#{16}",
        "#{15}",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+#{11}",
        "+#-###-###-####",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0#### ######",
        "0# ## ## ## ##",
        "0##/#{8}",
    ),
    "ssn": ("###-##-####",),
    "secret": ("H{32}", "H{40}", "A{20}", "A{40}"),
}

# Surrounding context for each PII kind. The asterisk marks where the value is inserted.
CONTEXT_TEMPLATES = {
    "email": ("*", "*", "*", "<*>", "(*)", "W: *"),
    "ip": ("*", "*", "*:####", "[*]"),
    "card": ("*", "*", "W: *"),
    "phone": ("*", "*", "*", "Tel: *", "call *", "phone: *"),
    "ssn": ("*", "W: *"),
    "secret": ('token = "*"', "W_key=*", "password: *", "Bearer *", "secret: '*'"),
}

# Numbers and identifiers that resemble PII but are not.
HARD_NEGATIVE_FORMATS = (
    "####-##-##",
    "##/##/####",
    "##.##.####",
    "##:##",
    "##:##:##",
    "####-##-## ##:##",
    "$#,###.##",
    "##.#%",
    "#.#",
    "version #.#.#.#",
    "version #",
    "v#.##.#",
    "####",
    "###",
    "##",
    "#",
    "####-####",
    "###-###",
    "(####)",
    "#{10}",
    "#{13}",
    "### ### ###",
    "#.###.###",
    "ISBN ###-#-##-######-#",
    "order ###-#{7}",
    "commit H{40}",
    "H{32}",
    "H{8}-H{4}-H{4}-H{4}-H{12}",
    "https://W.W.T/W",
    "W.T",
    "@W",
    "at W",
    "at W. W",
    "at W.T",
    "W-W #.#",
    "W.W()",
    "+##",
    "+#.#",
    "W_W = ##",
    'W = "W"',
    "key W",
    "W dot W",
    "W's",
)

# Suffix styles for the words in a line: mostly plain prose, sometimes the noise found in web crawls.
LINE_STYLES = ("*", "*", "*", "*", "*", "* |", "* -", "*MM", "*MMM")

_PLACEHOLDER_PATTERN = re.compile(
    r"(?<![A-Z])[WTOHA](?![A-Z])(?:\{\d+\})?|#(?:\{\d+\})?"
)


def generate_synthetic_examples(spark: SparkSession, num_lines: int = 700) -> DataFrame:
    """Generate lines of `text` labelled with their PII `spans`."""
    rng = random.Random(0)
    return create_small_df(
        spark, [_generate_line(rng) for _ in range(num_lines)], EXAMPLE_SCHEMA
    )


def _generate_line(rng: random.Random) -> tuple[str, list[dict]]:
    style = rng.choice(LINE_STYLES)
    text = ""
    spans = []
    for _ in range(rng.randint(1, 9)):
        text += " " * bool(text)
        draw = rng.random()
        if draw < 0.2:
            (kind,) = rng.choices(
                list(FORMATS), [len(formats) + 2 for formats in FORMATS.values()]
            )
            prefix, suffix = (
                _fill_template(part, rng)
                for part in rng.choice(CONTEXT_TEMPLATES[kind]).split("*")
            )
            value = _fill_template(rng.choice(FORMATS[kind]), rng)
            spans.append(
                {
                    "kind": kind,
                    "start": len(text + prefix),
                    "end": len(text + prefix + value),
                }
            )
            text += prefix + value + suffix
        else:
            text += _fill_template(
                rng.choice(HARD_NEGATIVE_FORMATS) if draw < 0.35 else "W", rng
            )
        text += rng.choice(["", "", "", "", "", ".", ","]) + style[1:].replace(
            "M", rng.choice("!#$%&*+=?~")
        )
    return text.upper() if rng.random() < 0.1 else text, spans


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        placeholder = match[0][0]
        count = int(match[0][2:-1] or 1)
        if placeholder == "W":
            word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(1, 9)))
            return word.capitalize() if rng.random() < 0.2 else word
        alphabets = {
            "#": string.digits,
            "H": string.digits + "abcdef",
            "A": string.digits * 2 + string.ascii_letters,
            "O": [str(octet) for octet in [*range(10)] * 5 + [*range(256)]],
            "T": ("com", "org", "net", "de", "fr", "info", "example"),
        }
        return "".join(rng.choices(alphabets[placeholder], k=count))

    return _PLACEHOLDER_PATTERN.sub(expand_placeholder, template)
