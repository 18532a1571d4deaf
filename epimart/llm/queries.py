"""Queries that run the operators on the tables in a data directory with production settings.

When an operator's output is as large as its input, the query returns counts and SHA-256 digests so
that two runs or implementations can be compared without storing their full output.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epimart.llm import bpe, language, mixing, pii, simhash
from epimart.llm.embedding_dedup import group_similar_vectors
from epimart.llm.html_extraction import extract_main_text
from epimart.llm.licenses import scan_licenses
from epimart.llm.pii_examples import generate_labelled_examples
from epimart.llm.pii_patterns import PATTERN_KINDS
from epimart.sources.tables import read_with_inferred_schema

SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_COPIES = 2.0
VOCABULARY_FILE = "word_bpe_49k.json"


def production_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load the corpus tokenizer from `tokenizer_dir`, defaulting to `$TOKENIZER_DIR`."""
    return bpe.Tokenizer.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, its group and its keep flag."""
    return group_similar_vectors(
        read_with_inferred_schema(spark, data_dir, "embeddings"), threshold=0.93
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's regex match counts by kind, match digest and serialized PII spans."""
    pattern_spans = F.filter("pii_spans", lambda span: span["by_pattern"])

    def serialize_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    tagger = pii.train_tagger(generate_labelled_examples(spark))
    return pii.detect_pii(_read_documents(spark, data_dir), tagger).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        F.sha2(serialize_spans(pattern_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("pii_spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter out of training for evaluation."""
    documents = _read_documents(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = language.identify_language(
        documents, language.train_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    return bpe.encode_and_decode(
        _read_documents(spark, data_dir), production_tokenizer()
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the training mix and its source target."""
    documents = _read_documents(spark, data_dir)
    weights = mixing.assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    plan = mixing.plan_mix(documents, weights, MIX_SHARE, MAX_COPIES)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_with_inferred_schema(spark, data_dir, "pages"))


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    documents = _read_documents(spark, data_dir)
    groups = simhash.group_near_duplicates(documents, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses that each document names or quotes, with the evidence for each."""
    scanned_df = scan_licenses(_read_documents(spark, data_dir))
    return scanned_df.select("doc_id", "licenses", "license_findings")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_with_inferred_schema(spark, data_dir, "documents")
