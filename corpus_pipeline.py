"""Corpus pipeline that applies four filters to raw documents, then tokenizes them.

Each stage takes a Spark session, the previous stage's output and the corpus table directory.
Classifiers are trained on that directory's labelled documents, and thresholds are calibrated on the
stage's input. Filters preserve the input columns. Null text is treated as empty, empty input gives
empty output, and duplicate rows are kept or dropped together until deduplication retains one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from axleyard.llm import bpe, decontamination, quality, simhash, toxicity
from axleyard.llm.queries import load_default_tokenizer, get_training_labels
from axleyard.llm.tables import read_table
from axleyard.scaling.scratch import ScratchSpace, materialize
from axleyard.scaling.sizing import spread


def _prepare_classifier_input(docs: DataFrame) -> DataFrame:
    """Select classifier inputs, nesting all columns in ``row`` so they can't be overwritten."""
    return spread(docs).select("doc_id", "text", "lang", F.struct("*").alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above their language's threshold."""
    labels = get_training_labels(read_table(spark, sf_dir, "labels"), "toxic")
    model = toxicity.fit_toxicity_model(read_table(spark, sf_dir, "documents"), labels)
    scored = toxicity.score_toxicity(_prepare_classifier_input(docs), model)
    flagged = toxicity.flag_toxic(scored, toxicity.calibrate_thresholds(scored, labels))
    return flagged.where("NOT rejected").select("row.*")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents below the quality quantile that best separates the labelled examples."""
    labels = get_training_labels(read_table(spark, sf_dir, "labels"), "quality")
    preferences = quality.preferences_from_labels(labels)
    ranker = quality.fit_ranker(read_table(spark, sf_dir, "documents"), preferences)
    ranked = quality.rank_documents(_prepare_classifier_input(docs), ranker)
    quantiles = quality.StrengthQuantiles(ranked, labels)
    flagged = quality.flag_low_quality(
        ranked, quantiles.quantile(quantiles.best_share())
    )
    return flagged.where("NOT rejected").select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per SimHash cluster (3-word shingles, linked at Hamming distance <= 2)."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item."""
    matches = decontamination.find_contamination(
        docs, read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, matches)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and whether decoding restores the text."""
    return bpe.round_trip(
        spread(docs.select("doc_id", "text")), load_default_tokenizer()
    ).selectExpr(
        "doc_id",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "decoded = binary(coalesce(text, '')) AS round_trips",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    *filters, (final_stage_name, final_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for _, stage in filters:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), final_stage_name)
