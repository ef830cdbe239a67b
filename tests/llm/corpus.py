"""Helpers for building small synthetic test corpora."""

import random
import re
import string

from tests.support import create_df

SCHEMA = "doc_id long, text string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "text_hash size shard score root part position findings slot range_no line toxic spans item_id"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "ÄÖ İß 😀 \x00  x",
    "x" * 300_000,
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower(text):
    return (text or "").translate(_LOWER)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def get_shingles(text, size=5):
    words = words_of(text)
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size, 0) + 1)
        if words
    }


class RandomTextGenerator(random.Random):
    """Generate random words and texts."""

    def words(self, count):
        return [
            "".join(self.choices("abcdeéfghiklmnoß", k=self.randint(3, 11)))
            for _ in range(count)
        ]

    def text(self, count):
        return " ".join(self.words(count))

    def edited(self, words, num_edits):
        words = list(words)
        for i in self.sample(range(len(words)), num_edits):
            words[i] = self.text(1)
        return words


def documents(spark, rows):
    """Create a DataFrame from (id, text) or (id, text, source) rows.

    CONFLICTING_COLUMNS are added as null columns to expose name collisions.
    """
    return create_df(
        spark,
        SCHEMA + "".join(f", {name} string" for name in CONFLICTING_COLUMNS),
        rows,
    )


def create_numbered_documents(spark, texts):
    return documents(spark, list(enumerate(texts)))


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}
