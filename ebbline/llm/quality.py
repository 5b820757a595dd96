"""Text quality filtering with heuristics and a calibrated logistic regression on hashed n-grams."""

from __future__ import annotations

import math
import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    broadcast,
    col,
    count_distinct,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    posexplode,
    xxhash64,
)

from ebbline.llm.arrays import (
    hash_columns,
    factorize_rows,
    lengths_to_offsets,
    slice_by_weight,
)
from ebbline.llm.batches import (
    BATCH_BYTES,
    Columns,
    apply_arrow_udf,
    cache_per_worker,
    estimate_row_sizes,
)
from ebbline.llm.columns import with_struct_fields
from ebbline.llm.texts import sanitized_text
from ebbline.llm.words import WHITESPACE_BYTES, TokenizedBatch
from ebbline.session import materialize

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
SYMBOLS = b"#*$%&|<>"

KEEP_THRESHOLD = 0.5
HIGH_QUALITY_THRESHOLD = 0.9

BUCKET_BITS = 18
MAX_CHAR_NGRAM = 4
_CHARACTER_MULTIPLIER = np.uint32(0x9E3779B1)
_FOLDS = 3
_EPOCHS = 15
_FIT_SCHEMA = "weights array<double>, margins array<double>, labels array<double>"

_ASSESSMENT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, probability double, tier string"
)


@dataclass(frozen=True)
class QualityModel:
    """Linear model of the calibrated log-odds that a text is good, with one weight per bucket."""

    weights: np.ndarray
    bias: float

    @property
    def is_fitted(self) -> bool:
        """False if there was too little training data. The bias and probabilities are then NaN."""
        return not math.isnan(self.bias)

    def probabilities(self, texts: pa.Array, words: TokenizedBatch) -> np.ndarray:
        features = ngram_features(texts, words)
        margins = [
            (self.weights[buckets] * values).sum() for buckets, values in features
        ]
        return _sigmoid(np.array(margins) + self.bias)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 3000,
    penalty: float = 0.003,
    bag_bytes: int = 2**24,
) -> QualityModel:
    """Train on at most ``sample_rows`` documents with ``labels`` (doc_id, quality 0 or 1).

    Documents are sampled by id hash and partitioned into bags of up to roughly ``bag_bytes`` of
    text. For each bag, three tasks each fit a logistic regression with an L2 ``penalty``, holding
    out one of three folds. The weights of all fits are averaged, then calibrated by Platt scaling
    on the held-out scores. Duplicate texts share a fold to prevent leakage, so uninformative
    labels yield the base rate.

    Each document is used once, with its majority label. Ties, null labels, null ids and labels of
    unknown documents are ignored. Unless each class appears in at least two folds, this warns and
    returns an unfitted model that produces no probabilities.
    """
    sample = materialize(_sample_labelled_docs(docs, labels, sample_rows))
    total_bytes = F.sum(octet_length("text"))
    n_folds = count_distinct("fold")
    class_stats = (
        sample.groupBy("label")
        .agg(total_bytes.alias("size"), n_folds.alias("folds"))
        .collect()
    )
    if sum(stats.folds > 1 for stats in class_stats) < 2:
        warnings.warn(
            "No quality model was fitted: too few good or bad examples", stacklevel=2
        )
        return QualityModel(np.zeros(2**BUCKET_BITS), math.nan)

    bag = pmod(
        F.hash("text"), sum(stats.size for stats in class_stats) // bag_bytes + 1
    )
    task_keys = {"bag": bag, "left_out": explode(lit(list(range(_FOLDS))))}
    grouped = sample.withColumns(task_keys).groupBy(*task_keys)
    fits = materialize(
        grouped.applyInArrow(lambda table: _fit_bag(table, penalty), _FIT_SCHEMA)
    )

    means = (
        fits.select(posexplode("weights"))
        .groupBy("pos")
        .agg(avg("col").alias("weight"))
    )
    weights = means.toArrow().sort_by("pos")["weight"].to_numpy()
    scores = sorted(fits.select(inline(arrays_zip("margins", "labels"))).collect())
    slope, intercept = platt_scaling(*np.array(scores).T)
    return QualityModel(slope * weights[:-1], float(slope * weights[-1] + intercept))


def assess_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add quality metrics and a keep/drop decision, computed over each full text.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (count of `SYMBOLS`);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a `REPEAT_WINDOW`-word n-gram that recurs in the text;
    - ``base_failed``: fewer than `MIN_WORDS` words, or over `MAX_REPEAT_PERCENT` percent repeated;
    - ``probability`` that the text is good, and its ``tier``: low, medium (at least
      `KEEP_THRESHOLD`) or high (at least `HIGH_QUALITY_THRESHOLD`). Both are null unless the model
      `is_fitted`;
    - ``kept``: passed the base checks and is not in the low tier.

    A null or empty text has no words and fails. Rows are scored independently, without a shuffle,
    so duplicate rows and null ids pass through. Existing columns with these names are overwritten;
    all others are preserved.
    """
    return with_struct_fields(docs, _assess_text(docs.sparkSession, model))


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows that `assess_quality` marks as ``kept``, with their columns unchanged."""
    return docs.filter(_assess_text(docs.sparkSession, model)["kept"])


def ngram_features(
    texts: pa.Array, words: TokenizedBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's n-gram hash buckets and the square roots of their relative frequencies.

    The vectors have unit L2 norm, so scores are comparable across text lengths. All bigrams of a
    repeated word share one bucket; otherwise repetition would have to be learned for each word.
    """
    hashes = words.hashes()
    bigrams = hash_columns([hashes[:-1], hashes[1:]]) * (hashes[:-1] != hashes[1:])
    unigrams = hashes.astype(np.uint32)
    bigrams = bigrams.astype(np.uint32)
    for text, (start, end) in zip(texts, pairwise(words.offsets.tolist()), strict=True):
        ngrams = [unigrams[start:end], bigrams[start : max(end - 1, start)]]
        code_points = np.frombuffer(text.as_py().encode("utf-32-le"), "<u4")
        rolling_hash = code_points * _CHARACTER_MULTIPLIER
        for order in range(2, MAX_CHAR_NGRAM + 1):
            rolling_hash = (
                rolling_hash[:-1] ^ code_points[order - 1 :]
            ) * _CHARACTER_MULTIPLIER
            ngrams.append(rolling_hash)
        buckets, counts = np.unique(
            np.concatenate(ngrams) >> (32 - BUCKET_BITS), return_counts=True
        )
        yield buckets, np.sqrt(counts / max(counts.sum(), 1))


def fit_logistic(
    examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the weights that minimize total log loss plus ``penalty`` / 2 times their squared norm.

    ``examples`` are sparse (buckets, values) vectors, and may use one extra bucket after the
    n-gram buckets for the bias. Uses dual coordinate descent (Yu, Huang and Lin, 2011): the weights
    are a linear combination of the examples, and each step uses bisection to set one example's
    dual coefficient equal to its residual error.
    """
    weights = np.zeros(2**BUCKET_BITS + 1)
    alphas = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    signs = (2 * labels - 1).tolist()
    for row in chain.from_iterable(
        rng.permutation(len(examples)) for _ in range(_EPOCHS)
    ):
        buckets, values = examples[row]
        active_weights = weights[buckets]
        scaled_sq_norm = float(values @ values) / penalty
        base_margin = (
            signs[row] * float(active_weights @ values) - scaled_sq_norm * alphas[row]
        )
        alpha = 0.5
        for halvings in range(2, 24):
            is_too_high = (
                math.log(alpha / (1 - alpha)) + base_margin + scaled_sq_norm * alpha > 0
            )
            alpha += -(0.5**halvings) if is_too_high else 0.5**halvings
        weights[buckets] = (
            active_weights + signs[row] * (alpha - alphas[row]) / penalty * values
        )
        alphas[row] = alpha
    return weights


def platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a non-negative slope and an intercept that map ``margins`` to log-odds (Platt, 1999).

    Label smoothing keeps the odds finite even for perfectly separable examples.
    """
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])

    def loss(params: np.ndarray) -> float:
        return (np.logaddexp(0, inputs @ params) - targets * (inputs @ params)).sum()

    params = base_rate_params = np.array(
        [0, math.log((n_positive + 1) / (n_negative + 1))]
    )
    for _ in range(50):
        probs = _sigmoid(inputs @ params)
        hessian = (inputs.T * probs * (1 - probs)) @ inputs
        step = np.linalg.lstsq(hessian, inputs.T @ (targets - probs))[0]
        params = min((params + step / 2**halvings for halvings in range(12)), key=loss)
    return tuple(params if params[0] > 0 else base_rate_params)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, sample_rows: int
) -> DataFrame:
    quality = col("quality").cast("int")
    votes = (
        labels.filter(quality.isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(quality).alias("vote"))
    )
    valid_votes = votes.filter("vote != 0.5").join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    sampled_votes = valid_votes.orderBy(xxhash64("doc_id"), "doc_id").limit(sample_rows)
    # Safe to broadcast: at most sample_rows rows with two numeric columns.
    texts = docs.select("doc_id", "text").join(broadcast(sampled_votes), "doc_id")
    sample = texts.groupBy("doc_id", "vote").agg(F.max(sanitized_text()).alias("text"))
    fold = pmod(xxhash64("text"), _FOLDS)
    return sample.select(F.round("vote").alias("label"), fold.alias("fold"), "text")


def _fit_bag(table: pa.Table, penalty: float) -> pa.Table:
    """Fit one bag and return a row of ``weights`` and the held-out ``margins`` and ``labels``."""
    table = table.sort_by([("text", "ascending"), ("label", "ascending")])
    texts = table["text"].combine_chunks()
    labels = table["label"].to_numpy()
    examples = [
        (
            np.append(buckets, np.uint32(2**BUCKET_BITS)),
            np.append(values, 1).astype(np.float32),
        )
        for chunk in slice_by_weight(estimate_row_sizes(texts), BATCH_BYTES)
        for buckets, values in ngram_features(
            texts[chunk], TokenizedBatch(texts[chunk])
        )
    ]
    is_held_out = pc.equal(table["fold"], table["left_out"]).to_numpy()
    weights = fit_logistic(
        list(compress(examples, ~is_held_out)), labels[~is_held_out], penalty
    )
    margins = [
        weights[buckets] @ values for buckets, values in compress(examples, is_held_out)
    ]
    columns = {"weights": weights, "margins": margins, "labels": labels[is_held_out]}
    return pa.table(
        {name: [np.array(values, float)] for name, values in columns.items()}
    )


def _assess_text(spark: SparkSession, model: QualityModel) -> Column:
    get_model = cache_per_worker(
        spark, lambda params: QualityModel(*params), (model.weights, model.bias)
    )

    def assess_batch(texts: pa.Array) -> Columns:
        words = TokenizedBatch(texts)
        encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        n_spaces, n_symbols, n_dup_lines = np.array(
            [_count_text_stats(text) for text in encoded]
        ).T
        n_repeated = _count_repeated_words(words)
        failed = (words.counts < MIN_WORDS) | (
            100 * n_repeated > MAX_REPEAT_PERCENT * words.counts
        )
        probs = get_model().probabilities(texts, words)
        tiers = np.array(["low", "medium", "high"])[
            np.digitize(probs, [KEEP_THRESHOLD, HIGH_QUALITY_THRESHOLD])
        ]
        metrics = [
            words.counts,
            pc.utf8_length(texts).to_numpy() - n_spaces,
            n_symbols,
            n_dup_lines,
        ]
        predictions = [
            pa.array(column, mask=np.isnan(probs)) for column in (probs, tiers)
        ]
        return [
            *metrics,
            n_repeated,
            failed,
            ~(failed | (probs < KEEP_THRESHOLD)),
            *predictions,
        ]

    return apply_arrow_udf(assess_batch, sanitized_text(), _ASSESSMENT_SCHEMA)


def _count_text_stats(text: bytes) -> tuple[int, int, int]:
    """Count the whitespace characters, symbols and duplicate lines in one text."""
    n_spaces, n_symbols = (
        len(text) - len(text.translate(None, b)) for b in (WHITESPACE_BYTES, SYMBOLS)
    )
    lines = [line for line in text.split(b"\n") if line.strip(WHITESPACE_BYTES)]
    return n_spaces, n_symbols, len(lines) - len(set(lines))


def _count_repeated_words(words: TokenizedBatch) -> np.ndarray:
    starts, text_indices = words.windows(REPEAT_WINDOW)
    if not len(starts):
        return np.zeros_like(words.counts)
    windows = np.lib.stride_tricks.sliding_window_view(words.ids, REPEAT_WINDOW)[starts]
    codes = factorize_rows(np.column_stack([text_indices.astype(np.int32), windows]))
    repeated_starts = starts[np.bincount(codes)[codes] > 1]
    is_covered = np.zeros(len(words.ids), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeated_starts + offset] = True
    return np.diff(lengths_to_offsets(is_covered)[words.offsets])
