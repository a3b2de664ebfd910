"""Language identification by multinomial naive Bayes over hashed character n-grams.

Fitting counts the n-grams of every labelled text and shuffles only per-task partial sums. Scoring needs no shuffle:
the log-probability matrix is broadcast, and its size depends only on the number of languages.

Naive Bayes is overconfident on out-of-distribution text, so the posterior also includes an unknown-language class
with a uniform distribution over the buckets.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from borrowdesk.llm.batches import map_batches, map_texts, iter_slices, whole_text
from borrowdesk.llm.columns import pack_columns, unpack_columns

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# The prior odds that a text is in none of the model's languages.
_UNKNOWN_LANGUAGE_ODDS = 1e-3
_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTER = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels, with a log prior and a row of log-probabilities for each."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def fit_language_model(
    training_df: DataFrame,
    text: str = "text",
    label: str = "lang",
    smoothing: float = 0.1,
) -> LanguageModel:
    """Fit a model on all rows with a label and non-empty text. Rows are not deduplicated.

    ``smoothing`` is the fraction of each language's probability mass spread uniformly over the buckets, so the penalty
    for an unseen n-gram is independent of corpus size. Without labelled text, the model has no languages. More than
    ``MAX_LANGUAGES`` labels raises ``ValueError``, which keeps the matrix under 130 MiB.
    """
    if not 0 < smoothing < 1:
        raise ValueError("smoothing must lie between 0 and 1")
    examples = training_df.select(
        col(label).cast("string").alias("lang"), whole_text(text).alias("text")
    )
    examples = examples.filter("lang IS NOT NULL AND text != ''")
    label_counts = dict(examples.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"{label} has more than {MAX_LANGUAGES} values")
    languages = sorted(label_counts)

    partial_counts = map_batches(
        examples, _count_ngrams, "lang string, bucket long, ngrams long"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket")
        .agg(F.sum("ngrams").alias("ngrams"))
        .toArrow()
    )
    counts = np.zeros((len(languages), _BUCKETS))
    language_index = pc.index_in(
        totals["lang"], pa.array(languages, totals["lang"].type)
    ).to_numpy()
    counts[language_index, totals["bucket"].to_numpy()] = totals["ngrams"].to_numpy()
    log_priors = np.log(
        [label_counts[language] / sum(label_counts.values()) for language in languages]
    )
    probabilities = (1 - smoothing) * counts / counts.sum(
        axis=1, keepdims=True
    ) + smoothing / _BUCKETS
    return LanguageModel(tuple(languages), log_priors, np.log(probabilities))


def identify_languages(
    df: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add or replace ``lang_pred``, the most likely language of each full text, and ``score``, its posterior.

    Text unlike any of the model's languages, such as text in another script, scores near 0. Text that is null or has
    no letters gets ``und`` with score 0, as does all text if the model has no languages. Ties go to the first
    language in the model. All rows are preserved, including duplicates.
    """
    # Weight each n-gram by its log-likelihood ratio against the unknown-language class. The padding bucket gets 0.
    log_ratios = np.pad(model.log_probabilities + np.log(_BUCKETS), ((0, 0), (0, 1)))
    log_ratios_bc = df.sparkSession.sparkContext.broadcast(log_ratios)
    languages = model.languages
    log_priors = model.log_priors

    def predict_batch(texts: list[str]) -> list[tuple[str, float]]:
        if not languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        # Multiply each sparse n-gram matrix (CSR layout, all values 1) by the dense weight matrix.
        scores = log_priors + sum(
            np.stack(
                [
                    np.add.reduceat(row.take(buckets), row_starts)
                    for row in log_ratios_bc.value
                ],
                axis=1,
            )
            for buckets, row_starts in _ngram_matrices(texts)
        )
        posteriors = np.exp(
            scores.max(axis=1)
            - np.logaddexp.reduce(
                scores, axis=1, initial=np.log(_UNKNOWN_LANGUAGE_ODDS)
            )
        )
        return [
            (
                (languages[best_idx], posterior)
                if _LETTER.search(doc_text)
                else (UNDETERMINED, 0.0)
            )
            for doc_text, best_idx, posterior in zip(
                texts, scores.argmax(axis=1), posteriors
            )
        ]

    predictions = pack_columns(
        df,
        guess=map_texts(
            predict_batch, "struct<lang_pred: string, score: double>", text
        ),
    )
    return unpack_columns(predictions.select("row", "guess.*"), "lang_pred", "score")


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_BUCKETS + 1, np.int64))
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for row_slice in iter_slices(texts):
                for buckets, _ in _ngram_matrices(texts[row_slice].to_pylist()):
                    counts[language.as_py()] += np.bincount(
                        buckets, minlength=_BUCKETS + 1
                    )
    for language, ngrams in counts.items():
        nonzero = np.flatnonzero(ngrams[:_BUCKETS])
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(nonzero)),
                "bucket": nonzero,
                "ngrams": ngrams[nonzero],
            }
        )


def _ngram_matrices(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the concatenated bucket indices of all texts and each text's start offset.

    Texts are lowercased, and each run of non-letter ASCII characters collapses to one space. N-grams that would
    extend past the end of their text go to the padding bucket ``_BUCKETS``.
    """
    padded = [f" {text.lower()} " for text in texts]
    lengths = np.fromiter(map(len, padded), np.int64, len(padded))
    text_starts = np.cumsum(lengths) - lengths
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    in_word = (code_points > 127) | (
        (code_points >= ord("a")) & (code_points <= ord("z"))
    )
    keep_mask = in_word | np.roll(in_word, 1)
    keep_mask[text_starts] = True
    code_points = np.where(in_word, code_points, np.uint32(ord(" ")))[keep_mask]
    lengths = np.add.reduceat(keep_mask, text_starts, dtype=np.int64)
    ends = np.cumsum(lengths)

    hashes = np.zeros(len(code_points), np.uint32)
    out_of_bounds = np.zeros(0, np.int64)
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes + np.roll(code_points, -offset)) * _HASH_MULTIPLIER
        buckets = (hashes >> np.uint32(32 - _BUCKET_BITS)).astype(np.intp)
        buckets[out_of_bounds] = _BUCKETS
        yield buckets, ends - lengths
        out_of_bounds = np.append(out_of_bounds, (ends - offset - 1)[lengths > offset])
