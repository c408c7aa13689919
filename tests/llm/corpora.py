"""Small test corpora. All text is synthetic."""

import random
import re

DOCS_SCHEMA = "doc_id long, text string"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f ",
    "one",
    "a\x00b \x1c\x85\xa0 c d",
    "naïve café 東京 😀 ÉCOLE " * 3,
    "x" * 3_000,
    "ab " * 700,
    "\n\nleading and trailing\r\n\n",
]


def split_words(text):
    return WORD_PATTERN.findall(text or "")


def last_if_null(doc_id):
    return (doc_id is None, doc_id or 0)


def generate_words(rng, count, vocabulary=50_000):
    return [
        f"{'wé'[number % 7 == 0]}{number:x}"
        for number in rng.choices(range(vocabulary), k=count)
    ]


def apply_random_edits(rng, words, num_edits):
    """Return a copy of ``words`` with up to ``num_edits`` random replacements, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = generate_words(
            rng, rng.randrange(2)
        )
    return words


def generate_overlapping_corpus(seed, documents=120):
    """Generate a corpus with exact and near duplicates, shared passages and within-document repeats.

    Edge-case texts, null IDs and duplicate rows are appended.
    """
    rng = random.Random(seed)
    passages = [generate_words(rng, count) for count in (12, 49, 50, 51, 90, 200)]
    generated_docs = []
    for _ in range(documents):
        base_words = generate_words(rng, rng.randrange(1, 150))
        position = rng.randrange(len(base_words) + 1)
        variants = [
            base_words,
            base_words[:position] + rng.choice(passages) + base_words[position:],
            base_words[:position] * 3 + base_words,
        ]
        if generated_docs:
            variants += [
                rng.choice(generated_docs),
                apply_random_edits(rng, rng.choice(generated_docs) + base_words[:4], 3),
            ]
        generated_docs.append(rng.choice(variants))
    texts = [
        rng.choice((" ", " ", " ", "\n", " \t")).join(words) for words in generated_docs
    ] + EDGE_CASE_TEXTS
    rows = list(zip(rng.sample(range(-50, 10_000), len(texts)), texts))
    return [
        *rows,
        rows[0],
        rows[1],
        (rows[2][0], texts[3]),
        (None, texts[4]),
        (None, texts[5]),
        (None, None),
    ]


def with_conflicting_columns(df, *extra_names):
    """Add string columns that collide with operators' internal column names, and one whose name needs quoting."""
    conflicting_names = (
        "id",
        "tag",
        "doc",
        "row",
        "start",
        "end",
        "spans",
        "words",
        "found",
        "node",
        "a.b",
        *extra_names,
    )
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in conflicting_names))


def assert_columns_preserved(result_df, input_df, *replaced_columns):
    preserved_columns = [
        f"`{name}`" for name in input_df.columns if name not in replaced_columns
    ]
    assert sorted(map(repr, result_df.select(preserved_columns).collect())) == sorted(
        map(repr, input_df.select(preserved_columns).collect())
    )
    assert len(set(result_df.columns)) == len(result_df.columns)
