"""Helpers for building small document tables in tests. All text is synthetic."""

import random
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "doc identity counts failed found rate rated_source part base place origin tie node cell size copy "
    "bucket marks spans kept score margin n_words n_tokens cluster shard slot component odd.name "
    "text_hash document copies ids turn"
).split()


def make_document(doc_id, text, source="web"):
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": "en",
        "source": source,
        "n_chars": len(text or ""),
    }


def make_document_rows(texts):
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts)]


def create_documents_df(spark, rows):
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMA))


def with_conflicting_columns(docs_df):
    return docs_df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )


def generate_words(seed, n_words):
    """Generate a list of synthetic words, about 20% of which are stop words."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ja ke li mé nö pa re si tu".split()
    return [
        (
            rng.choice(["the", "and", "of"])
            if rng.random() < 0.2
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    ]


def make_edge_case_documents():
    """Return rows covering nulls in every column, empty, blank and very long text, and duplicate rows and IDs."""
    passage = " ".join(generate_words("passage", 70))
    return [
        make_document(5, f"{passage} first"),
        make_document(5, f"{passage} first"),
        make_document(5, " ".join(generate_words("same id", 30))),
        make_document(None, f"without id {passage}"),
        make_document(None, None, None),
        make_document(-3, ""),
        make_document(2**62, " \t\n\x0b\x0c\r "),
        make_document(7, passage.replace(" ", "\n\t"), None)
        | {"lang": None, "n_chars": None},
        make_document(8, None),
        make_document(9, "one word \x00 \U0001f600"),
        make_document(10, " ".join(generate_words("long", 30_000)) + " " + passage),
        make_document(11, "x" * 3000),
        make_document(12, "ha " * 400),
    ]


def identity(row):
    """Return a sort key that matches the operators' document ordering. Duplicate rows share a key."""
    return (
        row["doc_id"] is None,
        row["doc_id"] or 0,
        sha256((row["text"] or "").encode()).hexdigest(),
    )


def read_sample_rows(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python(df):
    return any(
        marker in get_executed_plan(df)
        for marker in ("Python", "Pandas", "Arrow", "ExistingRDD")
    )
