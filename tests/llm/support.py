"""Helpers for building small test corpora. All text is synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}

# The operators' intermediate and output column names, added to inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    *(
        "bucket",
        "component_id",
        "found",
        "id",
        "ids",
        "key",
        "lot",
        "offset",
        "quality",
    ),
    *(
        "queue",
        "rank",
        "record",
        "row",
        "score",
        "shard",
        "size",
        "slot",
        "vector",
        "words",
    ),
)


def prose(seed, words, vocabulary=2_000):
    """Generate synthetic text in which every fourth word is 'the'."""
    word_ids = random.Random(seed).choices(range(vocabulary), k=words)
    return " ".join(
        "the" if i % 4 == 0 else f"w{word_id}" for i, word_id in enumerate(word_ids)
    )


def apply_random_edits(text, seed, num_edits):
    """Return the text with random word substitutions, deletions and insertions."""
    rng, words = random.Random(seed), text.split()
    for edit in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = [f"e{seed}x{edit}"][
            : rng.randrange(4)
        ]
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "12 34 !?",
    "x",
    "Two Words",
    "two\x0bwords",
    "İstanbul ǅ ΟΔΟΣ é ́ straße no break\x00\x1c\x85",
    "日本語のテキスト 😀👩‍👩‍👧 ▁marker  it's <|endoftext|>",
    "a" * 3_000,
    prose("long", 60_000),
]


def table(name, rows):
    schema = SCHEMAS[name]
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=False)) for row in rows], schema
    )


def with_conflicting_columns(arrow_table):
    for name in CONFLICTING_COLUMNS:
        if name not in arrow_table.column_names:
            arrow_table = arrow_table.append_column(
                name, pa.array(["extra"] * len(arrow_table), pa.string())
            )
    return arrow_table


def create_df(spark, rows, name="documents"):
    """Create a DataFrame from values for a table's leading columns, adding columns with conflicting names."""
    return spark.createDataFrame(with_conflicting_columns(table(name, rows)))


def write_corpus(data_dir: Path, **tables) -> str:
    for name in SCHEMAS:
        pq.write_table(
            with_conflicting_columns(table(name, tables.get(name, []))),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def evaluate_column(spark, texts, column):
    """Evaluate a column expression on each text and return the values in input order."""
    result = (
        create_df(spark, enumerate(texts))
        .coalesce(2)
        .select("doc_id", column.alias("value"))
        .toArrow()
    )
    return result.sort_by("doc_id")["value"].to_pylist()


def to_tuples(data):
    return [
        tuple(row.values())
        for row in (data if isinstance(data, pa.Table) else data.toArrow()).to_pylist()
    ]


def read_sample_rows(data_dir, name="documents"):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir, sql):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.sql(sql).to_arrow_table()


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component by brute force."""
    component_ids = {node: node for node in nodes}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
