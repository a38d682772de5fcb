"""Synthetic edge-case data and simple reference implementations for the operator tests."""

import random
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from feedloom.llm.corpus import tokenizer_file

# Added to every test table to expose name collisions with operators' internal or output columns.
CONFLICTING_COLUMNS = (
    "_rank block cell component content count counts ids key original rank row score shard start "
    "task ticket vector version"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \n\t ",
    "one",
    "Same words twice.",
    "Same words twice.",
    "He's here; they'LL  go,\n\nwe've 12,345.6 ''s 'll",
    "Tiếng Việt é 中文　 😀  x\x00y \x1c   ΟΔΟΣ İ",
    "before <|endoftext|> after",
    "z" * 3000,
    " ".join(f"word{n % 977}" for n in range(40_000)),
]
# Includes a null id, a duplicate id and a duplicate row.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, -3),
    (None, "no id"),
    (1, "another text"),
    (2, EDGE_CASE_TEXTS[5]),
]

_FRAGMENTS = [
    *"''''    \n\n\t\r,.!sstrevmlldSAé中1²½😀\x00\x1c\x85\xa0́᠎ ​　ΣİᲉ",
    *("'re", "'ll", "'s", " the", "<|endoftext|>"),
]


def generate_fuzz_texts(count: int) -> list[str]:
    """Generate short random texts from characters that exercise tokenizer rules."""
    rng = random.Random(1)
    return ["".join(rng.choices(_FRAGMENTS, k=rng.randrange(12))) for _ in range(count)]


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], **types: pa.DataType
) -> DataFrame:
    """Build a DataFrame with the given column names and types, plus `CONFLICTING_COLUMNS`."""
    table = pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )
    extra_columns = {name: lit("clash") for name in CONFLICTING_COLUMNS}
    return spark.createDataFrame(table).coalesce(2).withColumns(extra_columns)


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_dataframe(spark, rows, doc_id=pa.int64(), text=pa.string())


def embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_dataframe(
        spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float32())
    )


def make_invalid_vectors(dimensions: int) -> list[list | None]:
    rest = [1.0] * (dimensions - 1)
    non_finite_vectors = [[value, *rest] for value in (None, np.nan, np.inf, -np.inf)]
    return [None, [], [0.0] * dimensions, rest, *non_finite_vectors]


def reference_token_ids(
    file: str, texts: Iterable[str | None], eos_id: int
) -> list[list[int]]:
    """Encode each full text with the tokenizers library and append `eos_id`."""
    tokenizer = Tokenizer.from_file(tokenizer_file(file))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for text in texts
    ]


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def reference_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the minimum id in its connected component."""
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def generate_labelled_sentences(
    count: int, rng: random.Random
) -> list[tuple[str, int]]:
    """Generate (sentence, label) pairs. Every fourth contains an insult and is labelled 1."""
    neutral_words = (
        "the a is was in on of and said today teacher garden green river morning idea student "
        "motor window paper table house market walked reads quietly bright music letter water"
    ).split()
    rows = []
    for index in range(count):
        words = rng.choices(neutral_words, k=rng.randrange(8, 14))
        toxic = int(index % 4 == 0)
        if toxic:
            words[rng.randrange(8)] = rng.choice(
                ["idiot", "moron", "stupid", "imbecile"]
            )
        rows.append((" ".join(words).capitalize() + ".", toxic))
    return rows
