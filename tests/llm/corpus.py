"""Generators for small test corpora. All texts, credentials and labels are synthetic."""

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
# Column names that the operators use internally or add to their output.
CONFLICTING_COLUMNS = "row key text2 counts spans block bit ids size lot shard owner data node a.b".split()

_SYLLABLES = "ka to mi ren sol va der ung é ão lis pen or an ti bu".split()


def generate_words(seed, num_words):
    """Generate synthetic words from random syllables."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_prose(seed, num_words=120):
    """Generate multiline text made of synthetic sentences."""
    words = generate_words(seed, num_words)
    sentences = (
        " ".join(words[i : i + 11]).capitalize() for i in range(0, num_words, 11)
    )
    return "".join(
        f"{text}.{' ' if n % 3 else chr(10)}" for n, text in enumerate(sentences, 1)
    )


def generate_corrupted_text(seed, num_words=120):
    """Generate text with one of three corruption patterns, selected by ``seed``."""
    words = generate_words(seed, num_words)
    return [" | ".join(words), "!! ".join(words).upper(), "### ".join(words)][seed % 3]


def replace_random_words(text, seed, num_replacements):
    """Replace ``num_replacements`` randomly chosen words with random tokens."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_replacements):
        words[i] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def make_document_rows(texts):
    """Build one document row per text, with IDs starting at 0."""
    return [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]


def create_documents_df(spark, rows):
    """Create a DataFrame from document rows."""
    return spark.createDataFrame(rows, SCHEMA).coalesce(3)


def make_edge_case_rows():
    """Build edge cases: nulls in every column, empty/blank/long texts, duplicate IDs and rows."""
    return [
        (1, generate_prose(1), "en", "web", 1),
        (2, None, None, None, None),
        (3, "", "en", "", 0),
        (4, " \t\n\x0b\x0c\r", "de", "web", 6),
        (5, generate_prose(5, 60_000), "en", "books", 1),
        (6, "one", "en", None, 3),
        (
            7,
            "naïve 😀 漢字\u00a0it's <|endoftext|> \x00 12,5\r\n\r\nTOKEN = 'made-up'",
            "fr",
            "é",
            1,
        ),
        (8, "a" * 5000, "en", "web", 5000),
        (9, generate_prose(9), "en", "web", 1),
        (9, generate_prose(9), "en", "web", 1),
        (10, generate_prose(10), "en", "web", 1),
        (10, generate_prose(11), "en", None, 1),
        (None, generate_prose(12), "en", "web", 1),
        (None, generate_prose(1), None, "web", 1),
        (-(2**62), generate_prose(13), "en", "Web", 1),
        (2**62, generate_prose(13), "en", "books", 1),
    ]
