"""Generate synthetic training examples for PII detection in a corpus with no labelled spans.

Corpus excerpts provide realistic background text. Synthetic names, addresses and numbers are inserted
from templates, along with hard negatives that resemble PII.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence

from climbout.llm.pii_patterns import DIGITS, PII_KINDS, is_card, find_pattern_spans
from climbout.llm.skip_chain import Example, Span

# Possible values for the {field} placeholders in templates.
FIELD_CHOICES = {
    "title": (
        "Mr.",
        "Mrs.",
        "Ms.",
        "Dr.",
        "Prof.",
        "Mr",
        "Herr",
        "Frau",
        "Madame",
        "Monsieur",
        "Señor",
        "Señora",
    ),
    "intro": (
        "my name is",
        "Dear",
        "Name:",
        "Regards,",
        "signed by",
        "ich heiße",
        "je m'appelle",
        "me llamo",
    ),
    "call": (
        "call",
        "Call",
        "phone",
        "Phone:",
        "Tel.",
        "tel:",
        "mobile",
        "fax",
        "Telefon",
        "téléphone",
        "teléfono",
    ),
    "thing": (
        "order",
        "invoice",
        "item",
        "serial",
        "page",
        "ticket",
        "ref",
        "ISBN",
        "no.",
    ),
    "ending": ("com", "org", "net", "de", "fr", "es"),
}

# In a template, <kind:...> marks an entity and each # is a random digit. The first template in a group
# introduces the entity; the others are repeat mentions without context cues.
PII_TEMPLATES = (
    ("{title} <name:{Last}>", "<name:{Last}>", "<name:{LAST}>"),
    (
        "{title} <name:{First} {Last}>",
        "<name:{Last}>",
        "<name:{First}>",
        "<name:{First} {Last}>",
    ),
    (
        "{intro} <name:{First} {Last}>",
        "<name:{Last}>",
        "<name:{First}>",
        "<name:{LAST}>",
    ),
    ("{intro} <name:{First}>", "<name:{First}>"),
    ("{call} <phone:{number}>", "<phone:{number}>"),
    ("{call} <phone:0## #######>",),
    ("{call} <phone:###-####>",),
    ("<phone:(###) ###-####>",),
    ("<phone:###-###-####>",),
    ("<phone:+# (###) ###-####>",),
    ("<phone:+## ## #### ####>",),
    ("<email:{first}.{last}@{site}.{ending}>",),
    ("<email:{first}.##@{site}#.{last}.{ending}>",),
    ("<email:{first} at {site} dot {ending}>",),
    ("<email:{first} [at] {site} [dot] {ending}>",),
    ("<email:{first}(at){site}.{ending}>",),
    ("<ip:1##.##.1##.#>",),
    ("<ip:1##[.]##[.]1##[.]##>",),
    ("<card:{card}>",),
)
NON_PII_TEMPLATES = (
    ("{thing} {number}", "{number}"),
    ("{number}", "{number}"),
    ("{Last}", "{Last}", "{LAST}"),
    ("{Last} {Last} {Last} {Last}",),
    ("the {First} {Last} {Site}, version #.#", "{First} {Last}"),
    ("(c) 20## {First} {Site}",),
    ("20##-0#-1#", "0#/1#/20##", "1#:##:##", "19##-20##"),
    ("$#,###.##", "##.#%", "###", "(20##)", "(###)", "### ###", "###-###"),
    ("9##.##.3##.#", "#.##.#", "+## ###"),
    ("{thing} {not_card}", "978-#-###-#####-#"),
    ("{not_card}",),
    (
        "{site}={code}",
        "{code}",
        "https://www.{site}.{ending}/{last}",
        "{site}.{ending}",
    ),
    ("at {site}", "at the {site}", "by {Site}", "is {Site}", "me {site}", "the dot"),
    ("at at at at at at at at", "dot dot dot dot", "at {site} at {last} at"),
)

ENTITY_PATTERN = re.compile(r"<(\w+):([^>]*)>")


def make_examples(excerpts: Sequence[str], count: int, seed: int = 0) -> list[Example]:
    """Generate ``count`` examples by cycling through ``excerpts``, padding short ones with random words."""
    rng = random.Random(seed)
    excerpt_words = [excerpt.split(" ") for excerpt in excerpts] or [[]]
    return [
        _generate_example(rng, excerpt_words[i % len(excerpt_words)])
        for i in range(count)
    ]


def _generate_example(rng: random.Random, words: list[str]) -> Example:
    words = words + [_generate_random_word(rng) for _ in range(20 - len(words))]
    parts: list[tuple[str, list[Span]]] = [(word, []) for word in words]
    template_groups = [*rng.sample(PII_TEMPLATES, 2), *rng.sample(NON_PII_TEMPLATES, 2)]
    phrases = []
    for first_mention, *repeat_mentions in template_groups:
        fields = _generate_fields(rng)
        templates = [
            first_mention,
            *(
                rng.choices(repeat_mentions, k=rng.randrange(4))
                if repeat_mentions
                else ()
            ),
        ]
        phrases += [_render_template(rng, template, fields) for template in templates]
    rng.shuffle(phrases)
    for position, phrase in zip(
        sorted(rng.sample(range(len(parts) + 1), len(phrases)), reverse=True), phrases
    ):
        parts.insert(position, phrase)
        # Add sentence boundaries: names are hardest to detect at the start, where any word is capitalized.
        if position and words[position - 1].isalpha() and rng.random() < 0.4:
            parts[position - 1] = (words[position - 1] + ".", [])

    text, spans = "", []
    for part, part_spans in parts:
        spans += [
            (kind, len(text) + start, len(text) + end)
            for kind, start, end in part_spans
        ]
        text += part + " "
    pattern_spans = find_pattern_spans(text)
    return Example(text, pattern_spans, [*pattern_spans, *spans])


def _render_template(
    rng: random.Random, template: str, fields: dict[str, str]
) -> tuple[str, list[Span]]:
    rendered = re.sub("#", lambda _: rng.choice(DIGITS), template).format(**fields)
    text, *rest = ENTITY_PATTERN.split(rendered)
    spans = []
    for kind, entity, suffix in zip(rest[::3], rest[1::3], rest[2::3]):
        spans.append((PII_KINDS.index(kind), len(text), len(text) + len(entity)))
        text += entity + suffix
    return text + rng.choice(("", "", "", ",", ".")), spans


def _generate_fields(rng: random.Random) -> dict[str, str]:
    fields = {name: rng.choice(options) for name, options in FIELD_CHOICES.items()}
    for name in ("first", "last", "site"):
        word = _generate_random_word(rng)
        fields.update(
            {name: word, name.title(): word.title(), name.upper(): word.upper()}
        )
    digits = f"{rng.randrange(10**15):015d}"
    card_candidates = sorted(
        (digits + check_digit for check_digit in DIGITS), key=is_card
    )
    numeric_fields = {
        "number": digits[: rng.randint(7, 11)],
        "card": card_candidates[-1],
        "not_card": card_candidates[0],
    }
    return {
        **fields,
        **numeric_fields,
        "code": f"{rng.getrandbits(rng.choice((32, 72, 160))):x}",
    }


def _generate_random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
