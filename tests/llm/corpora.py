"""Small test corpora and pure-Python reference implementations of shared operator logic."""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Sequence
from itertools import combinations
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.support import create_arrow_table, create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PAGES_SCHEMA = "page_id long, url string, html string"
SYLLABLES = "ka to mi re su na lo vé the ing er on ß an qu".split()

# Column names that the operators also use, plus one that needs quoting.
CONFLICTING_COLUMNS = """
    size shard slot position row node item queue content copy group label weight tile count key end
    start kept n_words n_tokens token_ids secrets component_id text_key text_hash _range _key_hash
    a.b
""".split()

# Synthetic texts covering edge cases in splitting, normalization and encoding.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "one",
    "it's we're I'll they've 'r 'l  'LL ''s\n're",
    "a  b   c\n\n\nd \n e\t\tf  ",
    "no\N{NO-BREAK SPACE} break\N{EM SPACE}  wide\x85 \N{IDEOGRAPHIC SPACE}\nend \x1c \x1f x",
    "漢字かな 🙂🙂 é e\N{COMBINING ACUTE ACCENT} ΣΑΣ. İI \N{KELVIN SIGN} ½ ٣٤ \x00 nul",
    "x<|endoftext|>y  <|endoftext|> .<|endoftext|><|endoftext|>s <|startoftext|> <|endof",
    "word.Word,word;word:word!word?... 3.14 a.b.c (x). 1234567890",
    "letters of a later Unicode: a" + chr(0x88F) + "b " + chr(0x11DE0) + "1",
    "z" * 700 + " " * 300 + "=" * 500 + "in" * 300,
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate text of random synthetic words with punctuation and line breaks."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly chosen words in ``text`` with new ones."""
    rng = random.Random(seed)
    words = split_words(text)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows with edge-case texts, a very long text, a duplicate row and ID, and null IDs."""
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, generate_text(1, 60_000), generate_text(2, 70)])
    )
    return [
        *rows,
        rows[-1],
        (rows[-1][0], generate_text(3, 60)),
        (None, generate_text(4, 60)),
        (None, None),
    ]


def write_corpus(
    folder: Path,
    documents: Sequence[tuple],
    labels: Sequence[tuple] = (),
    vectors: Sequence = (),
) -> str:
    tables = {
        "documents": (documents, DOCUMENTS_SCHEMA),
        "labels": (labels, "doc_id long, quality int"),
        "embeddings": (vectors, "vec_id long, embedding array<float>, label int"),
        "pages": ([(row[0], "u", row[1]) for row in documents], PAGES_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        pq.write_table(
            create_arrow_table(rows, StructType.fromDDL(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def create_texts_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame of (doc_id, text) plus `CONFLICTING_COLUMNS`."""
    return add_conflicting_columns(create_df(spark, rows, "doc_id long, text string"))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    missing_columns = [name for name in CONFLICTING_COLUMNS if name not in df.columns]
    return df.repartition(3).withColumns(dict.fromkeys(missing_columns, lit("mine")))


def brute_force_component_ids(
    ids: list[int | None], has_edge: Callable[[int, int], bool]
) -> list:
    """Return the smallest non-null ID in each row's connected component by checking all pairs."""
    components = [{node} for node in range(len(ids))]
    for i, j in combinations(range(len(ids)), 2):
        if components[i] is not components[j] and has_edge(i, j):
            merged = components[i] | components[j]
            for node in merged:
                components[node] = merged
    return [
        min({ids[node] for node in component} - {None}, default=None)
        for component in components
    ]
