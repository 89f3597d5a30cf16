"""Small synthetic corpora and shared test helpers."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = ["ka", "lo", "mi", "ne", "ru", "sa", "té", "vo", "zü", "pan", "dor", "il"]
# Column names that collide with those used by the operators.
CONFLICTING_COLUMNS = [
    "row",
    "score",
    "shard",
    "address",
    "tokens",
    "secrets",
    "fingerprint",
    "kept",
    "part",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic synthetic text with a line break roughly every 20 words."""
    rng = random.Random(seed)
    return "".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3)))
        + rng.choice(" " * 19 + "\n")
        for _ in range(num_words)
    ).rstrip()


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "one"),
    (5, "One  TWO"),
    (6, "one\ntwo"),
    (7, "İstanbul ÉCOLE naïve 😀 漢字\u00a0x\u2028y\x85z \x00 \x1f"),
    (8, "the same row twice"),
    (8, "the same row twice"),
    (9, "one id, two texts"),
    (9, "the other of those"),
    (None, "no id at all"),
    (None, "no id  at all"),
    (None, "one"),
    (None, None),
    (-(2**63), " padded "),
    (2**63 - 1, "padded"),
    (10, generate_text(0, 60_000)),
    (11, generate_text(0, 60_000) + " ending"),
    (12, "x" * 100_000),
]


def documents(spark, rows, partitions: int = 3):
    """Build a (doc_id, text) DataFrame with extra columns that have conflicting or dotted names."""
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    columns |= {
        name: pa.array([name] * len(rows), pa.string())
        for name in [*CONFLICTING_COLUMNS, "a.b"]
    }
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


def write_corpus(folder, rows, toxic_labels: dict[int, int]) -> str:
    """Write `documents` and `labels` tables into `folder`."""
    docs = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "lang": pa.nulls(len(rows), pa.string()),
        "source": pa.array(["test"] * len(rows), pa.string()),
        "n_chars": pa.array(
            [None if t is None else len(t) for _, t in rows], pa.int64()
        ),
        "score": pa.array(["mine"] * len(rows), pa.string()),
    }
    labels = {
        "doc_id": pa.array(toxic_labels, pa.int64()),
        "toxic": pa.array(toxic_labels.values(), pa.int32()),
    }
    pq.write_table(pa.table(docs), folder / "documents.parquet")
    pq.write_table(pa.table(labels), folder / "labels.parquet")
    return str(folder)


def table_rows(
    folder: str, table: str = "documents", columns=("doc_id", "text")
) -> list[tuple]:
    arrow_table = pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def ascii_words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def min_doc_id(ids) -> int | None:
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
