"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epimart.llm.batches import (
    all_characters,
    to_code_points,
    lengths_to_offsets,
    map_text_batches,
    text_or_empty,
    iter_text_slices,
)

UNDETERMINED = "und"

# Size limit for the collected and broadcast matrix: 256 languages at the default 2 ** 17 buckets.
MAX_MODEL_CELLS = 1 << 25

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE_CODE_POINT = np.uint32(ord(" "))


@dataclass(frozen=True)
class NGramFeatures:
    """Character n-gram features of length 1 to `longest`, hashed into `2 ** hash_bits` buckets.

    Text is lowercased, and each run of whitespace, digits and ASCII punctuation is collapsed into
    a single space.
    """

    longest: int = 4
    hash_bits: int = 17

    @property
    def buckets(self) -> int:
        return 1 << self.hash_bits

    def sparse_rows(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the concatenated bucket ids and per-text start offsets for each n-gram length.

        N-grams that would overlap the previous text get the padding bucket id `self.buckets`.
        """
        padded = [f" {text.lower()} " for text in texts]
        code_points = self._blanked.take(to_code_points("".join(padded)))
        starts = lengths_to_offsets([len(text) for text in padded])[:-1]
        keep_mask = np.append(
            True,
            (code_points[1:] != _SPACE_CODE_POINT)
            | (code_points[:-1] != _SPACE_CODE_POINT),
        )
        keep_mask[starts] = True
        keep_indices = np.flatnonzero(keep_mask)
        code_points = code_points.take(keep_indices)
        starts = np.searchsorted(keep_indices, starts)

        hashes = np.zeros_like(code_points)
        for lookback in range(self.longest):
            hashes = (np.roll(hashes, 1) ^ code_points) * _HASH_MULTIPLIER
            buckets = (hashes >> np.uint32(32 - self.hash_bits)).astype(np.intp)
            buckets.put(
                starts[:, None] + np.arange(lookback), self.buckets, mode="clip"
            )
            yield buckets, starts

    @cached_property
    def _blanked(self) -> np.ndarray:
        characters = all_characters()
        is_separator = np.char.isspace(characters) | np.char.isdigit(characters)
        is_separator[:128] = ~np.char.isalpha(characters[:128])
        return np.where(is_separator, _SPACE_CODE_POINT, characters.view(np.uint32))


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters: log priors and per-bucket log-likelihoods (one row per language)."""

    features: NGramFeatures
    languages: list[str]
    log_prior: np.ndarray
    log_likelihood: np.ndarray


def train_language_model(
    documents: DataFrame,
    features: NGramFeatures = NGramFeatures(),
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train a model on the `text` n-grams of rows with a non-null `lang`, ignoring other columns.

    Counts are pre-aggregated per task, so a dominant language does not skew the shuffle. Duplicate
    rows are counted each time, and texts without letters are skipped. If there is no usable
    training data, the model has no languages. Raises `ValueError` if the model would exceed
    `MAX_MODEL_CELLS`.
    """
    labelled = documents.filter(F.isnotnull("lang")).select(
        F.col("lang").cast("string"), text_or_empty("text").alias("text")
    )
    if labelled.select("lang").distinct().count() * features.buckets > MAX_MODEL_CELLS:
        raise ValueError("too many languages for this many buckets; lower hash_bits")
    counts = (
        labelled.mapInArrow(
            partial(_count, features), "lang string, bucket long, n long"
        )
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = sorted(counts["lang"].unique().to_pylist())
    language_idx = pc.index_in(
        counts["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    matrix = np.zeros((len(languages), features.buckets + 1))
    matrix[language_idx, counts["bucket"].to_numpy()] = counts["n"].to_numpy()

    n_texts = matrix[:, -1]
    smoothed = matrix[:, :-1] + smoothing
    log_likelihood = np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    return LanguageModel(
        features, languages, np.log(n_texts / n_texts.sum()), log_likelihood
    )


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most likely language of the full `text`, and its posterior as `score`.

    Existing columns with those names are overwritten, and all others are preserved. Ties are broken
    alphabetically. Texts that are null or have no letters are labelled `und` with score 0, as is
    every text if the model has no languages.
    """
    features = model.features
    languages = model.languages
    log_prior = model.log_prior
    padded_weights = np.pad(model.log_likelihood, ((0, 0), (0, 1)))
    broadcast_weights = documents.sparkSession.sparkContext.broadcast(padded_weights)

    def predict(texts: list[str]) -> list[tuple[str, float]]:
        if not languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        scores = np.repeat(log_prior[:, None], len(texts), axis=1)
        for buckets, starts in features.sparse_rows(texts):
            for score, weights in zip(scores, broadcast_weights.value):
                score += np.add.reduceat(
                    weights.take(buckets), starts, dtype=np.float64
                )
        posteriors = 1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)
        return [
            (
                (languages[best_idx], posterior)
                if _has_letter(text)
                else (UNDETERMINED, 0.0)
            )
            for text, best_idx, posterior in zip(
                texts, scores.argmax(axis=0), posteriors
            )
        ]

    prediction = map_text_batches(
        "text", "struct<lang: string, score: double>", predict
    )
    return documents.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _count(
    features: NGramFeatures, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count n-grams by language within a partition. The padding bucket stores the text count."""
    totals = defaultdict(lambda: np.zeros(features.buckets + 1, np.int64))
    n_texts = Counter()
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            for texts in iter_text_slices(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                if texts := list(filter(_has_letter, texts)):
                    n_texts[language] += len(texts)
                    for buckets, _ in features.sparse_rows(texts):
                        np.add.at(totals[language], buckets, 1)
    for language, counts in totals.items():
        counts[-1] = n_texts[language]
        nonzero = np.flatnonzero(counts)
        columns = {
            "lang": pa.repeat(language, len(nonzero)),
            "bucket": nonzero,
            "n": counts[nonzero],
        }
        yield pa.record_batch(columns)
