"""Small test corpora. All texts are synthetic, and some are deliberately malformed."""

import random
import re
import string
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that collide with the operators' intermediate and output columns, plus one containing a dot.
CONFLICTING_COLUMN_NAMES = (
    "row kept score count size lines dropped digest text_hash component bucket pool tile label "
    "ids tokens shard slot n_tokens n_docs tokenizer batch vector cell block rank word spans a.b"
).split()


def random_words(seed: object, length: int, vocab_size: int = 100_000) -> list[str]:
    """Generate a reproducible list of random lowercase words."""
    rng = random.Random(str(seed))
    word_ids = (rng.randrange(vocab_size) + 26**3 for _ in range(length))
    return [
        "".join(chr(97 + word_id // 26**i % 26) for i in range(4))
        for word_id in word_ids
    ]


def replace_random_words(words: Sequence[str], seed: object, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words and return the space-joined text."""
    positions = random.Random(str(seed)).sample(range(len(words)), num_edits)
    replacements = dict(zip(positions, random_words(seed, num_edits)))
    return " ".join(replacements.get(i, word) for i, word in enumerate(words))


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


LONG_TEXT = "\n".join(" ".join(random_words(line, 30)) for line in range(4000))

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\n",
    "one",
    "ONE",
    "one two three",
    "  One\ttwo\nthree  ",
    "Ünï ÇÖDÉ 漢字 かな 🛒🛒 ▁marked blank  wide\x00nul \x85next",
    "ünï çödé 漢字 かな 🛒🛒 ▁marked blank  wide\x00nul \x85next",
    "a a a a a a a a a a",
    "it's   they'll've 1234567 <s> <unk> <|endoftext|> #*$%&|<>",
    "a repeated line\na repeated line\r\n\n A Repeated Line \nshort\nshort\n",
    "a repeated line\néééééééééé\nééééééééé",
    "éééééééééé\nééééééééé\nÉÉÉÉÉÉÉÉÉÉ",
    "x" * 3000 + " " * 70 + "y",
    " ".join(random_words("ordinary", 80)),
    " ".join(random_words("ordinary", 80)),
    LONG_TEXT,
    LONG_TEXT + " and an ending",
]


def documents_of(
    spark: SparkSession, texts: Sequence, ids: Iterable | None = None
) -> DataFrame:
    """Build a three-partition DataFrame of ``doc_id`` and ``text``; ids default to 0..n-1."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    table = pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())})
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))
