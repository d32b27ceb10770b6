"""Queries that run the operators on stored tables and return compact, comparable results.

Functions that take a session and a folder read the tables in ``tables.SCHEMAS``. Classifiers train
on all folds but one, which is flagged as ``held_out`` so that their accuracy can be measured.
"""

import hashlib
import os
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from axleyard.llm import (
    bpe,
    chat,
    fingerprints,
    language,
    quality,
    sharding,
    simhash,
    toxicity,
)
from axleyard.llm.decontamination import find_contamination
from axleyard.llm.html_extraction import extract_main_text
from axleyard.llm.sampling import in_fold
from axleyard.llm.tables import null_to_empty, read_table
from axleyard.scaling.joins import null_safe_semi_join, null_safe_anti_join
from axleyard.scaling.scratch import materialize
from axleyard.scaling.sizing import spread

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
NUM_SHARDS = 8
QUALITY_THRESHOLD = 0.3
# Maps each label column to (held-out fold, number of folds).
HOLDOUT_FOLDS = {"quality": (0, 5), "toxic": (1, 3), "lang": (2, 4)}


def _is_held_out(label_col: str) -> Column:
    return in_fold(*HOLDOUT_FOLDS[label_col]).alias("held_out")


def _joined_sha256(values: Column) -> Column:
    return F.sha2(F.array_join(values, ","), 256)


def get_training_labels(df: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label_col`` aliased to ``label``, excluding the held-out fold."""
    return df.where(~_is_held_out(label_col)).select(
        "doc_id", F.col(label_col).alias("label")
    )


def load_default_tokenizer(folder: str | None = None) -> bpe.Tokenizer:
    """Load the multilingual tokenizer from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.Tokenizer.from_rank_file(
        f"{folder or os.environ['TOKENIZER_DIR']}/{VOCABULARY_FILE}"
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document; return its token count and digests of its ids and bytes."""
    docs = spread(read_table(spark, folder, "documents").select("doc_id", "text"))
    return bpe.round_trip(docs, load_default_tokenizer()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _joined_sha256(F.col("token_ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, with the cutoff at a quantile derived from the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = get_training_labels(read_table(spark, folder, "labels"), "quality")
    ranker = quality.fit_ranker(docs, quality.preferences_from_labels(labels))
    ranked = materialize(
        quality.rank_documents(spread(docs), ranker).drop("text"), "strengths"
    )
    quantiles = quality.StrengthQuantiles(ranked, labels)
    cutoff = quantiles.quantile(quantiles.best_share())
    return quality.flag_low_quality(ranked, cutoff, QUALITY_THRESHOLD).select(
        "doc_id",
        _is_held_out("quality"),
        F.col("quality").alias("score"),
        (F.col("quality") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score toxicity. ``predicted`` uses the default threshold, ``rejected`` a per-language one."""
    docs = read_table(spark, folder, "documents").select("doc_id", "lang", "text")
    labels = get_training_labels(read_table(spark, folder, "labels"), "toxic")
    model = toxicity.fit_toxicity_model(docs, labels)
    scored = materialize(
        toxicity.score_toxicity(spread(docs), model).drop("text"), "toxicity"
    )
    return toxicity.flag_toxic(
        scored, toxicity.calibrate_thresholds(scored, labels)
    ).select(
        "doc_id",
        _is_held_out("toxic"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.DEFAULT_THRESHOLD)
        .cast("int")
        .alias("predicted"),
        "threshold",
        "rejected",
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language."""
    docs = read_table(spark, folder, "documents")
    model = language.fit_language_model(docs, get_training_labels(docs, "lang"))
    return language.identify_languages(
        spread(docs.select("doc_id", "text")), model
    ).select(
        "doc_id", _is_held_out("lang"), "lang_pred", F.col("lang_score").alias("score")
    )


def shard_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of ``NUM_SHARDS`` shards balanced by byte size."""
    docs = sharding.with_key_and_size(read_table(spark, folder, "documents"))
    checksum = F.crc32(null_to_empty("text")).alias("text_crc32")
    records = materialize(docs.select("doc_id", "key", "size", checksum), "records")
    return sharding.assign_shards(
        records, sharding.plan_shards(records, NUM_SHARDS)
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) grown_shard",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text."""
    texts = extract_main_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    tables = (read_table(spark, folder, name) for name in ("documents", "benchmark"))
    return find_contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _joined_sha256(F.sort_array(F.col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate component."""
    components = simhash.near_duplicates(read_table(spark, folder, "documents"))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return components.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def version_likeness(versions: DataFrame) -> DataFrame:
    """Fingerprint each ``text`` and score its similarity to ``edited_text`` and ``next_text``."""
    sketches = versions.select(
        "doc_id",
        F.length(null_to_empty("text")).cast("long").alias("n_chars"),
        F.sha2(null_to_empty("edited_text"), 256).alias("edited_sha256"),
        fingerprints.sketch_text("text").alias("own"),
        fingerprints.sketch_text("edited_text").alias("edited"),
        fingerprints.sketch_text("next_text").alias("next"),
    )
    original, edited = F.col("own"), F.col("edited")
    return sketches.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprints.serialise_sketch(original).alias("fingerprint"),
        fingerprints.serialise_sketch(edited).alias("edited_fingerprint"),
        fingerprints.compare_sketches(original, edited).likeness.alias("near_edited"),
        fingerprints.compare_sketches(original, F.col("next")).likeness.alias(
            "near_next"
        ),
    )


def _hash_conversation_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Hash each conversation's parts incrementally to avoid buffering the whole conversation."""
    rows = (row for batch in batches for row in batch.to_struct_array())
    for conv_id, parts in groupby((row.as_py() for row in rows), itemgetter("conv_id")):
        counts = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars"], 0)
        hashers = {"turns": hashlib.sha256(), "loss": hashlib.sha256()}
        for part in parts:
            counts = {name: count + part[name] for name, count in counts.items()}
            for name, hasher in hashers.items():
                hasher.update(part[name])
        hex_digests = {
            f"{name}_sha256": hasher.hexdigest() for name, hasher in hashers.items()
        }
        yield {"conv_id": conv_id, **counts, **hex_digests}


def _round_trip_conversations(turns: DataFrame) -> DataFrame:
    """Format and re-parse conversations; return the counts and the bytes to hash per ``part``."""
    parsed = chat.format_conversations(turns).select(
        "conv_id",
        "part",
        chat.parse_turns("text").alias("turns"),
        F.array_join(chat.extract_loss_span_texts("text", "loss_spans"), "").alias(
            "loss"
        ),
        F.length("text").alias("formatted_chars"),
    )
    lines = F.transform("turns", lambda t: F.concat_ws("\n", t.role, t.text, F.lit("")))
    return parsed.select(
        "conv_id",
        "part",
        F.size("turns").alias("n_turns"),
        F.array_join(lines, "").cast("binary").alias("turns"),
        F.length("loss").alias("loss_chars"),
        F.col("loss").cast("binary"),
        "formatted_chars",
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse the turns and loss spans from the output, and hash both.

    The parts of a long conversation are formatted and parsed in separate tasks. SHA-256 is
    sequential, so they are streamed through a single task for the final hashing step only.
    """
    schema = StructType.fromDDL(
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
        "loss_sha256 string, formatted_chars bigint"
    )
    arrow_schema = to_arrow_schema(schema)

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = _hash_conversation_parts(batches)
        while chunk := list(islice(digests, 4096)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    def compute_digests(parts: DataFrame) -> DataFrame:
        return (
            parts.sortWithinPartitions("conv_id", "part")
            .drop("part")
            .mapInArrow(hash_batches, schema)
        )

    overflow_turns = turns.where(F.col("turn") >= chat.TURNS_PER_PART)
    long_conv_ids = materialize(
        overflow_turns.select("conv_id").distinct(), "long-conversations"
    )
    long_convs = _round_trip_conversations(
        null_safe_semi_join(turns, long_conv_ids, ["conv_id"])
    ).repartition("conv_id")
    # A short conversation is formatted in one task anyway, so its text needs no second shuffle.
    short_convs = _round_trip_conversations(
        null_safe_anti_join(turns, long_conv_ids, ["conv_id"]).repartition("conv_id")
    )
    return compute_digests(long_convs).unionByName(compute_digests(short_convs))
