"""A small synthetic training set for the PII tagger, for use until you have your own labelled data.

All names, numbers and credentials are generated from the templates below. The sentences are in
English, so in other languages the tagger only detects PII that is identifiable by word shape alone.
"""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from epimart.llm.word_shapes import CUE_WORDS

# Placeholders: # is a digit, ^ an uppercase letter, ~ a hex digit and * a letter or digit. <word>
# is a random word and <class> a cue word of that class; <Word> is capitalised and <WORD> uppercase.
_DATE_TEMPLATES = [
    "##/##/####",
    "####-##-##",
    "##.##.####",
    "# <Month> ####",
    "<Month> ##, ####",
]
_SECRET_KEY_TEMPLATES = [
    "~" * 32,
    "~" * 40,
    "*" * 12,
    "*" * 16,
    "*" * 24,
    "<word>_" + "*" * 30,
    "sk-" + "*" * 32,
]

# Positive examples: (kind, value templates, context templates in which @ marks the value).
_PII_TEMPLATES = [
    (
        "name",
        ["<Word>", "<Word> <Word>", "<Given_name> <Word>"],
        ["<Title>. @", "<Title> @"],
    ),
    (
        "name",
        ["<Word> <Word>"],
        ["my name is @", "<Name>: @", "Dear @,", "<Salutation>,\n@"],
    ),
    (
        "name",
        ["<Given_name> <Word>", "<Given_name> ^. <Word>"],
        ["@", "by @", "my name is @"],
    ),
    (
        "address",
        ["## <Word> <Street>", "### <Word> <Street>", "#### <Word> <Word> <Street>"],
        ["@", "lives at @", "Address: @"],
    ),
    (
        "telephone",
        ["(###) ###-####", "###-###-####", "###.###.####"],
        ["@", "<phone> @", "<Phone>: @", "call me at @"],
    ),
    (
        "telephone",
        ["### ### ####", "##########", "###-####"],
        ["<Phone>: @", "phone number is @"],
    ),
    ("account", ["###-##-####", "^^## #### #### #### #### ##"], ["@", "<ACCOUNT>: @"]),
    (
        "account",
        ["#########", "^########", "^^" + "#" * 20],
        [
            "<ACCOUNT> @",
            "<account> number @",
            "<Account> no. @",
            "<account> number is @",
        ],
    ),
    (
        "birthdate",
        _DATE_TEMPLATES,
        ["born on @", "born @", "date of birth: @", "DOB @", "<Birth>: @"],
    ),
    (
        "secret",
        _SECRET_KEY_TEMPLATES,
        ['<secret> = "@"', '"<secret>": "@"', "api_<secret>='@'"],
    ),
    (
        "secret",
        _SECRET_KEY_TEMPLATES,
        ["<secret>=@", "<secret>: @", "<SECRET>=@", "<Secret>: @"],
    ),
    ("secret", ["^^^^#^^^^^#^^^^^#^^^"], ["@", "@", "<secret> @"]),
]

# Hard negatives: non-PII text that resembles PII or tends to appear near it.
_NON_PII_PATTERNS = [
    *_DATE_TEMPLATES,
    *(
        context.replace("@", key)
        for key in _SECRET_KEY_TEMPLATES
        for context in ("@", '<word> = "@"')
    ),
    *("#" * num_digits for num_digits in (1, 2, 3, 4, 5, 7, 9, 10, 13, 16, 16, 20)),
    *(f"<{cue}>" for cue in CUE_WORDS if cue != "given_name"),
    *(
        "#.#.",
        "#.##.#",
        "###.###.###.###",
        "##.###.##.###",
        "###.#.###.##",
        "###.###.###",
    ),
    *(
        "#### #### #### ####",
        "####-####-####-####",
        "###-#-##-######-#",
        "##-##",
        "####-####",
    ),
    *(
        "$#,###.##",
        "##:##:##",
        "##%",
        "(####)",
        "(#)",
        "+# ###",
        "+## #",
        "<Word> ^^-^^ #.#.",
    ),
    *(
        "<word>.##@<word>#.<word>.<word>",
        "https://<word>.<word>/<word>/####",
        "### <Word> <Word>",
    ),
    *(
        "the <Word> <Word>, <Word> #.#",
        "the <WORD> <Word> <Word> <Word>",
        "<Word>: <Word> <word>",
    ),
    *(
        "the <secret> is <word>",
        "the name of <word>",
        "<Street> <word>",
        "<Month> ####",
    ),
    *(
        "<Salutation> <word>",
        "<salutation>. <Word>",
        "<Salutation>. <Word>",
        "<link>. <Word>",
    ),
]

_PLACEHOLDER_CHARSETS = {
    "#": string.digits,
    "^": string.ascii_uppercase,
    "~": "0123456789abcdef",
    "*": string.ascii_letters + string.digits * 2,
}


def generate_labelled_examples(
    spark: SparkSession, num_examples: int = 2400, seed: int = 0
) -> DataFrame:
    """Generate `num_examples` short texts labelled with PII `spans`. Some contain no PII."""
    rng = random.Random(seed)
    span_type = pa.struct(
        [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
    )
    schema = pa.schema([("text", pa.string()), ("spans", pa.list_(span_type))])
    rows = [_generate_example(rng) for _ in range(num_examples)]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def _generate_example(rng: random.Random) -> dict:
    """Generate one example with PII or hard negatives embedded in filler text.

    Some examples are uppercased or have punctuation noise, to resemble web text.
    """
    noise = rng.choice(string.punctuation) * rng.randint(2, 3)
    separator = rng.choices([" ", " | ", f"{noise} "], [8, 1, 2])[0]
    text = _generate_filler_text(rng, separator)
    spans = []
    for _ in range(2):
        if rng.random() < 0.55:
            kind, value_templates, context_templates = rng.choice(_PII_TEMPLATES)
            prefix, suffix = rng.choice(context_templates).split("@")
            text += _fill_placeholders(prefix, rng)
            value = _fill_placeholders(rng.choice(value_templates), rng)
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
            text += value + suffix
        else:
            text += _fill_placeholders(rng.choice(_NON_PII_PATTERNS), rng)
        terminator = rng.choice(
            [separator, separator, separator, ", ", ". ", ".\n", "\n"]
        )
        next_template = (
            rng.choice(["<word>", "<link>"])
            if terminator in (separator, ", ")
            else "<Word>"
        )
        if rng.random() < 0.1:
            break
        text += (
            terminator
            + _fill_placeholders(next_template, rng)
            + separator
            + rng.choice(["", _generate_filler_text(rng, separator)])
        )
    use_uppercase = rng.random() < 0.15 and all(
        span["kind"] != "name" for span in spans
    )
    return {"text": text.upper() if use_uppercase else text, "spans": spans}


def _generate_filler_text(rng: random.Random, separator: str) -> str:
    templates = [
        "<word>",
        "<link>",
        "<Word>",
        "<word>,",
        "<word>. <Word>",
        "<word>.\n<Word>",
    ]
    weights = [12, 2, 1, 2, 2, 1] if rng.random() < 0.9 else [1, 0, 8, 0, 0, 0]
    words = [
        _fill_placeholders(template, rng)
        for template in rng.choices(templates, weights, k=rng.randint(0, 6))
    ]
    if rng.random() < 0.08:
        repeated_word = _fill_placeholders(
            rng.choice(["^", "^.", "^,", "<Word>", "<Word>.", "<Word>,"]), rng
        )
        words[1:1] = [repeated_word] * rng.randint(2, 12)
    return "".join(word + separator for word in words)


def _fill_placeholders(template: str, rng: random.Random) -> str:
    def generate_replacement(match: re.Match) -> str:
        if match[0] in _PLACEHOLDER_CHARSETS:
            return rng.choice(_PLACEHOLDER_CHARSETS[match[0]])
        name = match[1]
        if name.lower() == "word":
            length = rng.choice([1, 2, 2, 3, 3, 4, 4, 5, 5, 6, 7, 8, 10, 13, 21])
            word = "".join(
                rng.choices(string.ascii_lowercase, k=length + name.istitle())
            )
        else:
            word = rng.choice(CUE_WORDS[name.lower()].split())
        return (
            word.upper()
            if name.isupper()
            else word.capitalize() if name[0].isupper() else word
        )

    return re.sub(r"[#^~*]|<(\w+)>", generate_replacement, template)
