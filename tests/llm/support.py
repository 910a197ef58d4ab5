"""Helpers for building small test corpora. All texts, addresses and numbers are synthetic."""

from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df, fixture_data_dir

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        " \t\r\n\x0b\x0c",
        "a",
        "two words",
        "1234 !?",
        "x\x00y",
        "\x1c\x1d a\x85b",
    ),
    *(
        "ÉCOLE École école",
        "e\u0301 İstanbul ΟΔΟΣ ǅ ß ẞ",
        "non\u00a0breaking\u2003spaces\u200b",
    ),
    *(
        "日本語のテキスト、です。",
        "🌿🌿 👩‍👩‍👧 🇩🇪",
        "हिन्दी ภาษาไทย",
        "it's I'LL 'd ''s x². ½ Ⅷ",
    ),
    *("a  b   c\r\n\r\n  d \n e\t\tf  ", "▁ a▁▁b ▁", "<s>a</s> <unk> <0x41>"),
    *(
        "a<|endoftext|>b <|startoftext|><|endoftext|>",
        "<|ENDOFTEXT|> </w>",
        "ab" * 700,
        " " * 70,
    ),
]

# Column names the operators use internally. Input columns with these names must not affect results.
_CONFLICTING_COLUMNS = (
    "score rejected lang_pred fingerprint component_id size taken target row position spans kept"
    " document document_key token_ids n_tokens features host path rule verdict count leader site"
    " draw origin bad good vector rank place"
).split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add dummy columns whose names collide with the operators' internal columns."""
    extra_columns = [name for name in _CONFLICTING_COLUMNS if name not in df.columns]
    return df.withColumns(dict.fromkeys(extra_columns, lit("extra")))


def create_corpus_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` rows, plus conflicting columns."""
    return with_conflicting_columns(
        create_df(spark, [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA)
    )


def edge_case_rows(*extra_texts: str) -> list[tuple]:
    """Return rows for the edge-case and extra texts, plus a duplicate row, reused ID and null ID."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, *extra_texts]))
    return [
        *rows,
        rows[-1],
        (5, "another text under an id that is taken"),
        (None, "without an id"),
    ]


def read_fixture_rows(table: str, *columns: str, scale: str = "sf0.001") -> list[tuple]:
    """Read the given columns of a fixture table as a list of tuples."""
    arrow_table = pq.read_table(
        f"{fixture_data_dir(scale)}/{table}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def random_text(rng: Random, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate ``n_words`` random, space-separated words."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )
