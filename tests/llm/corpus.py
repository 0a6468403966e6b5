"""Small test corpora. All text is synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "id version row group key size shard slot spans words n_words kept score rank node first ids stream".split()

_SYLLABLES = "an ber ca dö el fi gu hé is jo ka lu mi no or pa qui ra se tu ul vo wi ya zé".split()
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def generate_text(n_words: int, seed: int) -> str:
    return " ".join(words(n_words, seed))


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenise_normalised(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def make_edge_case_rows() -> list[tuple]:
    """Return ``(doc_id, text)`` rows with nulls, blanks, a very long text, duplicate rows and a duplicate id."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\v\f"),
        (9004, "x"),
        (9005, "İK ǅ ß 漢字 😀 é \x00\x1c    <s> <|endoftext|> � ▁ don't"),
        (None, None),
        (None, generate_text(120, 901)),
        (9006, generate_text(130, 902)),
        (9006, generate_text(130, 902)),
        (9007, generate_text(140, 903)),
        (9007, generate_text(150, 904)),
        (-(2**63), generate_text(90, 905)),
        (2**63 - 1, generate_text(200_000, 906)),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang, source])`` rows, with extra columns to test name collisions."""
    df = spark.createDataFrame(
        [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA
    )
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMN_NAMES})
