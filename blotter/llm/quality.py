"""Document quality by hierarchical empirical Bayes.

A logistic classifier, trained on labelled documents, turns a text into a likelihood ratio. The prior comes from where
the document was found: the share of good documents under its path, shrunk toward that of its host, which is shrunk
toward that of the corpus. How strongly each level is shrunk is estimated from how much its sites really differ.
"""

import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.frames import join_skewed
from blotter.learning.aggregation import sum_over_partitions
from blotter.llm.batches import (
    binary_array,
    flat_bytes,
    run_offsets,
    split_by_text_bytes,
)
from blotter.llm.corpus import document_key, sanitize_text, anti_join_documents
from blotter.llm.url_filter import url_host, url_path
from blotter.llm.words import tokenize_whitespace
from blotter.workspace import materialize

# Kinds of characters whose shares describe a text. Other printable ASCII, control codes and the rest follow.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,;:'\"()-",
    "!?",
)
_N_CHARACTER_CLASSES = len(_CHARACTER_CLASSES) + 3
_N_SIGNALS = _N_CHARACTER_CLASSES + 6
_KNOT_QUANTILES = (0.0, 0.05, 0.25, 0.75, 0.95)
_RIDGE = 1.0
_NEWTON_STEPS = 50
_ROWS_PER_BATCH = 2048
# The prior of a site counts as at least and at most this many documents.
_PRIOR_WEIGHT_RANGE = (2.0, 1e6)
_MIN_PROBABILITY = 1e-4


@dataclass(frozen=True)
class QualityClassifier:
    """Logistic regression on piecewise linear functions of a text's signals."""

    knots: np.ndarray
    spreads: np.ndarray
    weights: np.ndarray
    base_rate: float

    @classmethod
    def fit(cls, examples: DataFrame) -> "QualityClassifier":
        """Minimize the ridge-penalized loss over a stored table of `signals` and `label`, by a Newton step per pass.

        Without both labels, no text is evidence of anything.
        """
        totals = examples.agg(
            F.count("*"), F.sum("label"), F.min("label"), F.max("label")
        )
        n_rows, n_good, lowest, highest = totals.first()
        base_rate = ((n_good or 0) + 1) / (n_rows + 2)
        if lowest == highest:
            return cls(
                np.empty((0, _N_SIGNALS)),
                np.ones(_N_SIGNALS),
                np.log([base_rate / (1 - base_rate)]),
                base_rate,
            )
        knots = _compute_knots(examples, n_rows)
        spreads = np.maximum(_compute_stddevs(examples, n_rows), 0.01)
        weights = np.zeros(1 + knots.size)
        for _ in range(_NEWTON_STEPS):
            gradient, curvature = cls(knots, spreads, weights, base_rate)._derivatives(
                examples
            )
            step = np.linalg.solve(
                curvature + _RIDGE * np.eye(len(weights)), gradient + _RIDGE * weights
            )
            weights = weights - step / max(1, np.abs(step).max())
            if np.abs(step).max() < 1e-6:
                break
        return cls(knots, spreads, weights, base_rate)

    def log_odds(self, signals: np.ndarray) -> np.ndarray:
        """The log odds that each text is good, among texts like the labelled ones."""
        return _hinge_features(signals, self.knots, self.spreads) @ self.weights

    def _derivatives(self, examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """The gradient and the curvature of the loss of all examples."""

        def derive(signals: np.ndarray, labels: np.ndarray) -> np.ndarray:
            inputs = _hinge_features(signals, self.knots, self.spreads)
            predicted = _sigmoid(inputs @ self.weights)
            return np.vstack(
                [
                    inputs.T @ (predicted - labels),
                    (inputs.T * (predicted * (1 - predicted))) @ inputs,
                ]
            )

        total = _sum_over_examples(
            examples, derive, (1 + len(self.weights), len(self.weights))
        )
        return total[0], total[1:]


def site_levels(url: Column) -> tuple[Column, Column]:
    """The levels for documents with a URL: its host, and the first folder of its path."""
    return url_host(url), F.regexp_extract(url_path(url), "^/([^/]*)/", 1)


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    levels: Sequence[Column | str] = ("source", "lang"),
    threshold: float = 0.5,
) -> DataFrame:
    """Per row: `doc_id`, `quality_score`, `kept`, `classifier_score`, `site_prior` and `text_hash`.

    `labels` has `doc_id` and `quality`, 1 for good and 0 for bad. `levels` name a document's site from the widest to
    the narrowest; see `site_levels`. The classifier is fitted on all distinct labelled texts. The priors count all
    documents, each by its label or else its classifier score, and no document counts toward its own site's.
    `quality_score` is the posterior, and `kept` that it reaches `threshold`.

    A null text is empty, and texts of any length count whole. Null is a site like any other. Labels other than 0 and
    1 are ignored, and several for one id are averaged. Without any, every score is 0.5. Every row is scored, also with
    a null or repeated id. Other columns are ignored, and an empty table gives no rows.
    """
    sites = [f"site_{depth}" for depth in range(len(levels))]
    site_keys = [
        F.xxhash64(*_with_null_flags(levels[:depth])).alias(site)
        for depth, site in enumerate(sites, 1)
    ]
    texts = documents.select(document_key(documents), *site_keys, sanitize_text())
    measured = texts.mapInArrow(
        _compute_batch_signals, texts.drop("text").schema.add("signals", "binary")
    )
    quality = F.col("quality").cast("double")
    verdicts = (
        labels.filter(quality.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(quality).alias("label"))
    )
    stored = materialize(measured.select("key.*", *sites, "signals"))
    described = join_skewed(stored, verdicts, "doc_id", "left")

    classifier = _train_classifier(described)
    log_odds = F.arrow_udf(
        lambda signals: pa.array(classifier.log_odds(_as_matrix(signals))), "double"
    )
    scored = materialize(
        described.withColumn("log_odds", log_odds("signals")).drop("signals")
    )
    classifier_score = _logistic(F.col("log_odds"))
    placed = with_site_prior(
        scored.withColumn("good", F.coalesce("label", classifier_score)), sites
    )

    evidence = F.col("log_odds") - _logit(F.lit(float(classifier.base_rate)))
    posterior = _logistic(evidence + _logit(F.col("site_prior")))
    return placed.select(
        "doc_id",
        posterior.alias("quality_score"),
        (posterior >= threshold).alias("kept"),
        classifier_score.alias("classifier_score"),
        "site_prior",
        "text_hash",
    )


def drop_low_quality(documents: DataFrame, labels: DataFrame, **settings) -> DataFrame:
    """The documents that `score_quality` keeps under the same settings, with all their columns."""
    return anti_join_documents(
        documents, score_quality(documents, labels, **settings).filter(~F.col("kept"))
    )


def with_site_prior(rows: DataFrame, sites: Sequence[str]) -> DataFrame:
    """Add `site_prior`: the beta-binomial posterior mean of `good` among the other rows of each row's narrowest site.

    `sites` are key columns from the widest level to the narrowest, and a key determines those before it.
    """
    n_rows, total = rows.agg(F.count("*"), F.sum("good")).first()
    overall = F.lit(((total or 0) + 1) / (n_rows + 2))
    tallies = materialize(
        rows.groupBy(*sites).agg(F.count("*").alias("n"), F.sum("good").alias("n_good"))
    )
    placed = rows.withColumn("site_prior", overall)
    parents = None
    for depth, site in enumerate(sites):
        level = tallies.groupBy(*sites[: depth + 1]).agg(
            F.sum("n").alias("n"), F.sum("n_good").alias("n_good")
        )
        level = (
            level.withColumn("mean", overall)
            if parents is None
            else join_skewed(level, parents, sites[depth - 1])
        )
        weight = _estimate_prior_weight(level)
        posterior = (F.col("n_good") + weight * F.col("mean")) / (F.col("n") + weight)
        parents = level.select(site, posterior.alias("mean"))
        among_others = (
            F.col("n_good") - F.col("good") + weight * F.col("site_prior")
        ) / (F.col("n") - 1 + weight)
        counted = join_skewed(placed, level.select(site, "n", "n_good"), site)
        placed = counted.select(*rows.columns, among_others.alias("site_prior"))
    return placed


def compute_text_signals(texts: pa.Array) -> np.ndarray:
    """Per text: the shares of character kinds, its length, its mean word length and four measures of repetition."""
    kind_of = np.full(256, _N_CHARACTER_CLASSES - 1, np.int32)
    kind_of[:0x80], kind_of[0x21:0x7F] = (
        _N_CHARACTER_CLASSES - 2,
        _N_CHARACTER_CLASSES - 3,
    )
    for kind, characters in enumerate(_CHARACTER_CLASSES):
        kind_of[list(characters.encode())] = kind
    data, bounds = flat_bytes(texts)
    n_texts, n_bytes = len(texts), np.diff(bounds)
    cells = (
        np.repeat(np.arange(n_texts) * _N_CHARACTER_CLASSES, n_bytes) + kind_of[data]
    )
    shares = (
        np.bincount(cells, minlength=n_texts * _N_CHARACTER_CLASSES).reshape(
            n_texts, -1
        )
        / np.maximum(n_bytes, 1)[:, None]
    )

    words = tokenize_whitespace(texts)
    owners = words.owners
    n_words = np.maximum(words.counts, 1)
    owner_bits = n_texts.bit_length()

    def occurrences(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each distinct hash of each text: the text's number, and how often the hash comes again."""
        ordered = np.sort(
            hashes >> owner_bits | owners.view(np.uint64) << (64 - owner_bits)
        )
        runs = run_offsets(ordered)
        return owners[runs[:-1]], np.diff(runs) - 1

    word_owners, word_repeats = occurrences(words.hashes)
    most_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(most_repeats, word_owners, word_repeats)
    stutters = (words.hashes[1:] == words.hashes[:-1]) & (owners[1:] == owners[:-1])
    repetition = [
        np.bincount(word_owners, word_repeats, n_texts),
        np.bincount(*occurrences(words.ngrams(3)[-1]), n_texts),
        np.bincount(owners[1:][stutters], minlength=n_texts),
        most_repeats,
    ]
    lengths = [np.log1p(words.counts), np.log1p(n_bytes / n_words)]
    return np.column_stack([shares, *lengths, *(repetition / n_words)]).astype("<f4")


def _compute_batch_signals(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_by_text_bytes(batches):
        signals = binary_array(
            compute_text_signals(batch["text"]).ravel(),
            np.arange(len(batch) + 1) * _N_SIGNALS,
        )
        yield batch.drop_columns("text").append_column("signals", signals)


def _as_matrix(signals: pa.Array) -> np.ndarray:
    return flat_bytes(signals)[0].view("<f4").reshape(len(signals), _N_SIGNALS)


def _train_classifier(described: DataFrame) -> QualityClassifier:
    """Fit on distinct texts, so that a large group of copies is one example."""
    examples = (
        described.dropna(subset="label")
        .groupBy("text_hash", "signals")
        .agg(F.avg("label").alias("label"))
    )
    return QualityClassifier.fit(materialize(examples.drop("text_hash")))


def _sum_over_examples(
    examples: DataFrame,
    term: Callable[[np.ndarray, np.ndarray], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Add up `term(signals, labels)` over bounded runs of the examples, in the tasks that read them."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(shape)
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                run = batch.slice(start, _ROWS_PER_BATCH)
                total += term(_as_matrix(run["signals"]), run["label"].to_numpy())
        return total

    return sum_over_partitions(examples, add_up).reshape(shape)


def _compute_knots(examples: DataFrame, n_rows: int) -> np.ndarray:
    """The exact `_KNOT_QUANTILES` of each signal, interpolated between the two values that are nearest in rank."""
    places = np.array(_KNOT_QUANTILES) * (n_rows - 1)
    below, above = np.split(
        _compute_order_statistics(
            examples, np.concatenate([np.floor(places), np.ceil(places)])
        ),
        2,
    )
    return below + (above - below) * (places % 1)[:, None]


def _compute_order_statistics(examples: DataFrame, ranks: np.ndarray) -> np.ndarray:
    """Per rank from 0, the value that each signal has there.

    No signal is negative, so their bits are ordered like their values. Each pass settles a byte of them by counting.
    """
    found = np.zeros((len(ranks), _N_SIGNALS), np.int64)
    remaining = np.tile(ranks[:, None], _N_SIGNALS)
    for shift in (24, 16, 8, 0):
        counts = _sum_over_examples(
            examples, partial(_count_next_bytes, found, shift), (*found.shape, 256)
        )
        is_below = counts.cumsum(axis=2) <= remaining[..., None]
        remaining = remaining - (counts * is_below).sum(axis=2)
        found = found << 8 | is_below.sum(axis=2)
    return found.astype("<u4").view("<f4")


def _count_next_bytes(
    prefixes: np.ndarray, shift: int, signals: np.ndarray, _labels: np.ndarray
) -> np.ndarray:
    """Per row of `prefixes` and signal, how often each byte follows those leading bytes."""
    bits = signals.view("<u4").astype(np.int64) >> shift
    leading = bits >> 8
    cells = (bits & 255) + 256 * np.arange(_N_SIGNALS)
    counts = [
        np.bincount(cells[leading == prefix], minlength=256 * _N_SIGNALS)
        for prefix in prefixes
    ]
    return np.reshape(counts, (*prefixes.shape, 256))


def _compute_stddevs(examples: DataFrame, n_rows: int) -> np.ndarray:
    """The standard deviation of each signal."""

    def powers(signals: np.ndarray, _labels: np.ndarray) -> np.ndarray:
        values = signals.astype(np.float64)
        return np.stack([values.sum(axis=0), (values**2).sum(axis=0)])

    mean, mean_square = _sum_over_examples(examples, powers, (2, _N_SIGNALS)) / n_rows
    return np.sqrt(np.maximum(mean_square - mean**2, 0))


def _estimate_prior_weight(level: DataFrame) -> float:
    """How many documents the parent's `mean` is worth to the sites of a level, by the method of moments.

    If documents of one site are correlated by rho, a site's count of good ones has the variance
    n * m * (1 - m) * (1 + (n - 1) * rho). Each site's estimate of rho weighs by its size up to a hundred documents, so
    that one huge site cannot decide alone.
    """
    n, mean = F.col("n").cast("double"), F.col("mean")
    dispersion = (F.col("n_good") - n * mean) ** 2 / (n * mean * (1 - mean))
    trust = F.least(n - 1, F.lit(100.0))
    correlation = (
        level.filter(n > 1)
        .agg(F.sum(trust * (dispersion - 1) / (n - 1)) / F.sum(trust))
        .first()[0]
    )
    least, most = _PRIOR_WEIGHT_RANGE
    return (
        most
        if not correlation or correlation < 0
        else min(max(1 / correlation - 1, least), most)
    )


def _with_null_flags(levels: Sequence[Column | str]) -> list[Column]:
    """The levels, each with a mark of whether it is null, which a hash would otherwise pass over."""
    return [
        part
        for level in levels
        for part in (F.isnull(level), F.col(level) if isinstance(level, str) else level)
    ]


def _hinge_features(
    signals: np.ndarray, knots: np.ndarray, spreads: np.ndarray
) -> np.ndarray:
    return np.column_stack(
        [
            np.ones(len(signals)),
            *[np.maximum(signals - knot, 0) / spreads for knot in knots],
        ]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _logistic(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _logit(probability: Column) -> Column:
    inside = F.least(
        F.greatest(probability, F.lit(_MIN_PROBABILITY)), F.lit(1 - _MIN_PROBABILITY)
    )
    return F.log(inside / (1 - inside))
