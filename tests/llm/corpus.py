"""Small test corpora. All text is synthetic, including the toxic and malformed examples."""

import hashlib
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from axleyard.llm.tables import SCHEMAS
from axleyard.scaling.sizing import metadata_frame

SYLLABLES = {
    "en": "th er on an ing ed ly wh ou st",
    "de": "sch ung ein keit ä ü ch ge pf tz",
}
INSULTS = ["numbskull", "dunderhead", "nitwit"]


def prose(seed, words=60, lang="en"):
    """Generate random pseudo-words with occasional paragraph breaks."""
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    return "".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3)))
        + rng.choice([" "] * 9 + [".\n"])
        for _ in range(words)
    ).strip()


def insulting(seed, words=60, lang="en"):
    return f"{prose(seed, words, lang)} {INSULTS[seed % 3]} {prose(-seed, 5, lang)}"


def junk(seed, words=60, lang="en"):
    return prose(seed, words, lang).replace(" ", ["!! ", " | ", "$$$ "][seed % 3])


LONG_TEXT = prose("long", 110_000)
# Covers null, empty, whitespace-only, very long and non-ASCII text, a duplicate row and null IDs.
EDGE_CASE_DOCS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\r\x0b\x0c"),
    (9004, LONG_TEXT),
    (9005, "ÉCOLE İ ß 東京 🚗\x00\u00a0e\u0301 12"),
    (9006, "twice the same row"),
    (9006, "twice the same row"),
    (None, prose("no id")),
    (None, prose("no id either")),
]


def table(spark, table_name, rows):
    """Create a DataFrame with a corpus table's schema, padding short tuples with nulls."""
    num_columns = len(StructType.fromDDL(SCHEMAS[table_name]))
    return metadata_frame(
        spark,
        [(*row, *[None] * num_columns)[:num_columns] for row in rows],
        SCHEMAS[table_name],
    )


def documents(spark, rows, conflicting_columns=""):
    """Create a documents DataFrame, optionally with columns that collide with an operator's own."""
    return add_conflicting_columns(table(spark, "documents", rows), conflicting_columns)


def add_conflicting_columns(df, column_names):
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in column_names.split())
    )


def labels(spark, pairs, label_type="int"):
    return metadata_frame(spark, pairs, f"doc_id bigint, label {label_type}")


def write_corpus(folder, **tables):
    """Write all corpus tables to ``folder``; omitted tables are written empty."""
    for table_name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [dict(zip(schema.names, row)) for row in tables.get(table_name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), f"{folder}/{table_name}.parquet"
        )
    return str(folder)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()
