"""Corpus pipeline from raw documents to token ids: language filter, deduplicate, redact, mix, encode.

Each stage takes the session, the previous stage's output, and the data directory. All but the
last return exactly `COLUMNS`. `run` materializes each result to shared storage, so losing an
executor only recomputes part of one stage. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epimart.llm import bpe, language, mixing, pii, queries, simhash
from epimart.llm.pii_examples import generate_labelled_examples
from epimart.operators.rows import filter_without_pushdown
from epimart.sources.scratch import materialize
from epimart.sources.tables import read_with_inferred_schema

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

MIN_LANGUAGE_SCORE = 0.8


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents with a confident language prediction, and set `lang` to that prediction.

    The model is trained on the labelled documents. Null texts and texts without letters are
    dropped. If no document is labelled, no model can be trained and only those texts are dropped.
    """
    model = language.train_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}")).select(COLUMNS)
    accepted_df = filter_without_pushdown(
        language.identify_language(docs, model), F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return accepted_df.withColumn("lang", F.col("lang_pred")).select(COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the smallest document id in each near-duplicate cluster."""
    return simhash.drop_near_duplicates(
        docs.select(COLUMNS), queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII and credentials, and recompute `n_chars`. No documents are dropped."""
    redacted_df = pii.redact_pii(
        docs.select(COLUMNS), pii.train_tagger(generate_labelled_examples(spark))
    )
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to meet each source's target. Copies keep their id."""
    weights = mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return mixing.mix_documents(
        docs.select(COLUMNS), weights, queries.MIX_SHARE, queries.MAX_COPIES
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and their count, `n_tokens`. Null text yields no tokens."""
    encoded_df = bpe.encode(docs.select(COLUMNS), queries.production_tokenizer())
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return encoded_df.select(
        "doc_id", "lang", "source", "n_chars", n_tokens, "token_ids"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii_redaction", redact_personal_data),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final output."""
    docs = read_with_inferred_schema(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
