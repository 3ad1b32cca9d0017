"""Helpers for building test documents. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "key",
    "line",
    "lines",
    "numbers",
    "size",
    "draw",
    "origin",
    "copies",
    "kept",
    "fingerprint",
    "label",
    "features",
    "length",
    "start",
    "vector",
    "node",
    "host",
    "payload",
    "shard",
    "group",
    "score",
    "_salt",
    "a.b",
)

_SYLLABLES = "an be con de el fa gi ho in ja ko le mi no or pa qui re so ta un ve wi th er ing".split()


def table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from rows with the given number of partitions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table).repartition(partitions)


def documents(
    spark: SparkSession, texts: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of English web documents from ``(doc_id, text)`` pairs."""
    return table(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, text, "en", "web", len(text or "")) for doc_id, text in texts],
    )


def generate_text(seed: int, words: int) -> str:
    """Generate a single line of random pseudo-words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    )


def replace_random_words(text: str, seed: int, words: int = 1) -> str:
    """Replace the given number of randomly chosen words with generated ones."""
    rng, tokens = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(tokens)), words):
        tokens[index] = generate_text(rng.getrandbits(32), 1)
    return " ".join(tokens)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "12 + 34 = 46",
    "  Two\u00a0words\x1c only\u2003 \n",
    "ÄÖÜ İstanbul ΣΟΦΟΣ straße e\u0301 日本語のテキスト 😀😀 \x00 end",
    "a <|endoftext|> b  <|endoftext|>",
    "x" * 40_000,
    generate_text(99, 60_000),
]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with edge-case texts, nulls in each column, duplicate rows and IDs, and conflicting columns."""
    rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (None, generate_text(1, 50), "en", "web", 1),
        (20, generate_text(2, 50), None, None, None),
    ]
    rows += [(21, generate_text(3, 50), "de", "books", 1)] * 2 + [
        (22, generate_text(seed, 50), "de", "books", 1) for seed in (4, 5)
    ]
    return with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
