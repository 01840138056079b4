"""Detect verbatim or paraphrased benchmark items in a corpus using latent semantic retrieval.

Documents and items are split into overlapping passages, weighted by TF-IDF and projected into a latent space. Each
document passage is compared with the item passages by cosine similarity on the map side, so no text is shuffled.
Latent vectors represent short items poorly, so passages that share a word n-gram are also candidates, regardless of
similarity. Candidates are then verified using the word-level longest common subsequence (LCS) and the item's answer.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.frames import join_skewed
from blotter.llm.batches import (
    lengths_to_offsets,
    positions_within_runs,
    run_offsets,
    split_by_text_bytes,
)
from blotter.llm.corpus import document_key, sanitize_text, anti_join_documents
from blotter.llm.latent import (
    PASSAGE_WORDS,
    SEGMENT_WORDS,
    LatentSpace,
    Passages,
    TermWeights,
    encode_texts,
    extract_passage_terms,
)
from blotter.llm.spreading import measure_size
from blotter.llm.words import Words, tokenize_normalized
from blotter.workspace import materialize

_MATCH_SCHEMA = """
    key struct<doc_id long, text_hash long>, item_id long,
    lcs_share double, answer_found boolean, cosine double, first_word long"""
# An item without an answer is treated as a completion task, with this many trailing words as its answer.
_TRAILING_WORDS = 4
_SCORES_PER_BATCH = 1 << 21
_CANDIDATES_PER_BATCH = 4096
_PREFILTER_SLOTS = 1 << 19


@dataclass(frozen=True)
class LeakSettings:
    """Settings for candidate retrieval and verification.

    The latent space has `rank` dimensions. It is fitted on all item passages and, with the same total weight, on all
    passages of the deduplicated corpus. Term weights and the search include duplicates.

    A passage is a candidate if its latent cosine similarity is at least `min_cosine` and its projection onto the item
    passage is at least `min_coverage` of that passage's norm, or if the two share an n-gram of `min_words` words. It is
    a leak if a common subsequence of at least `min_words` words covers `min_lcs_share` of the item passage's term
    weight. That threshold drops to `min_lcs_share_with_answer` if the item's answer appears nearby.

    Items are sent to the tasks in blocks, each with its own latent space and corpus scan. A block is limited to about
    `block_bytes` and about `passages_per_dimension` times `rank` passages, since too many passages in one space reduce
    recall for paraphrased items.
    """

    rank: int = 128
    min_cosine: float = 0.35
    min_coverage: float = 0.3
    min_words: int = 8
    min_lcs_share: float = 0.6
    min_lcs_share_with_answer: float = 0.4
    block_bytes: int = 4 << 20
    seed: int = 0
    passages_per_dimension: int = 8


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return one row per matching (document, item) pair. `benchmark` has `item_id`, `text` and optionally `answer`.

    Returns `doc_id`, `text_hash`, `item_id`, and the best match's `lcs_share`, `answer_found`, `cosine` and
    `first_word` (the passage's word offset in the document). Matching ignores case and punctuation.

    An item with fewer than `min_words` words could match by chance, so it is reported only if all its words appear in
    order and its explicit `answer` appears nearby, not counting occurrences within the item itself.

    Null texts are treated as empty and never match. Texts are searched in full, regardless of length. Duplicate
    documents and items are reported once, and ids may be null. Other columns are ignored, and the result is empty if
    either input is empty.
    """
    texts = documents.select(document_key(documents), sanitize_text())
    answer = (
        sanitize_text("answer")
        if "answer" in benchmark.columns
        else F.lit("").alias("answer")
    )
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitize_text(), answer
    ).distinct()
    passages_per_block = settings.passages_per_dimension * settings.rank
    n_blocks = (
        max(
            measure_size(items)[1] // settings.block_bytes,
            extract_passage_terms(items).count() // passages_per_block,
        )
        + 1
    )

    corpus = encode_texts(texts)
    weights = TermWeights.count_coded(corpus)
    matches = []
    for block_id in range(n_blocks):
        block = items.filter(
            F.pmod(F.xxhash64(*items.columns), F.lit(n_blocks)) == block_id
        )
        space = _fit_latent_space(
            materialize(extract_passage_terms(block)), corpus, weights, settings
        )
        index = _ItemIndex.build(block.toArrow(), space, settings)
        matches.append(materialize(texts.mapInArrow(index.search, _MATCH_SCHEMA)))

    best_match = F.max(
        F.struct("lcs_share", "answer_found", "cosine", "first_word")
    ).alias("best")
    return (
        reduce(DataFrame.union, matches)
        .groupBy("key", "item_id")
        .agg(best_match)
        .select("key.*", "item_id", "best.*")
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Flag the documents in which `find_leaks` detects benchmark items.

    Returns `doc_id`, `contaminated`, `n_items`, and the best match's `item_id` and `lcs_share` for each input row.
    """
    leaks = (
        find_leaks(documents, benchmark, settings)
        .groupBy(F.struct("doc_id", "text_hash").alias("key"))
        .agg(
            F.count("*").alias("n_items"),
            F.max(F.struct("lcs_share", "item_id")).alias("best"),
        )
    )
    return join_skewed(
        documents.select(document_key(documents)), leaks, "key", "left"
    ).select(
        "key.doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        "best.item_id",
        "best.lcs_share",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return the documents with no matches from `find_leaks`, preserving all columns."""
    return anti_join_documents(documents, find_leaks(documents, benchmark, settings))


def weighted_lcs(
    patterns: np.ndarray, weights: np.ndarray, texts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per row, the maximum-weight common subsequence's share of the pattern weight and its length."""
    # Pack the weight (in units of 1/256) and the word count into one integer: weight * base + count.
    base = patterns.shape[1] + 1
    quantized_weights = np.rint(weights * 256).astype(np.int32)
    gains = np.where(quantized_weights > 0, quantized_weights * base + 1, 0)
    scores = np.zeros((len(texts), texts.shape[1] + 1), np.int32)
    for word, gain in zip(patterns.T, gains.T):
        match_scores = scores[:, :-1] + (texts == word[:, None]) * gain[:, None]
        np.maximum.accumulate(
            np.maximum(scores[:, 1:], match_scores), axis=1, out=scores[:, 1:]
        )
    return scores[:, -1] // base / quantized_weights.sum(axis=1), scores[:, -1] % base


def _fit_latent_space(
    items: DataFrame, corpus: DataFrame, weights: TermWeights, settings: LeakSettings
) -> LatentSpace:
    n_passages = corpus.agg(F.sum(F.col("n_segments") - 1)).first()[0] or 0
    item_norm = math.sqrt(max(n_passages / max(items.count(), 1), 1))
    return LatentSpace.fit(
        items.withColumn("norm", F.lit(item_norm)),
        weights,
        settings.rank,
        settings.seed,
        corpus,
    )


@dataclass(frozen=True)
class _Anchors:
    """Inverted index from sorted n-gram hashes to item passages. `sieve` is a prefilter that avoids most lookups."""

    run_words: int
    hashes: np.ndarray
    targets: np.ndarray
    sieve: np.ndarray

    @classmethod
    def build(
        cls,
        patterns: np.ndarray,
        ngram_size: int,
        short_rows: np.ndarray,
        weights: TermWeights,
    ) -> "_Anchors":
        """Index every word n-gram of every item passage, plus the rarest word of each passage in `short_rows`."""
        words = Words(patterns.ravel(), np.arange(len(patterns) + 1) * PASSAGE_WORDS)
        ngrams = words.ngrams(ngram_size)[-1].reshape(patterns.shape)
        is_anchor = (patterns != 0) & (np.arange(PASSAGE_WORDS) >= ngram_size - 1)
        rarest_idx = short_rows, weights.of(patterns[short_rows]).argmax(axis=1)
        ngrams[rarest_idx], is_anchor[rarest_idx] = patterns[rarest_idx], True
        hashes = ngrams[is_anchor]
        targets = np.nonzero(is_anchor)[0]
        order = np.argsort(hashes)
        prefilter = np.zeros(_PREFILTER_SLOTS, bool)
        prefilter[hashes.view(np.int64) & (_PREFILTER_SLOTS - 1)] = True
        return cls(ngram_size, hashes[order], targets[order], prefilter)

    def hits(self, words: Words, passages: Passages) -> np.ndarray:
        """Return one row per passage and anchor ending in it: the passage index and the anchor's range in `targets`."""
        ngrams = np.concatenate([words.ngrams(self.run_words)[-1], words.hashes])
        ends = np.flatnonzero(
            self.sieve[ngrams.view(np.int64) & (_PREFILTER_SLOTS - 1)]
        )
        starts, stops = (
            np.searchsorted(self.hashes, ngrams[ends], side)
            for side in ("left", "right")
        )
        ends, starts, stops = (
            values[starts < stops]
            for values in (ends % len(words.hashes), starts, stops)
        )

        text_idx = np.searchsorted(words.bounds, ends, "right") - 1
        low, high = (
            np.searchsorted(passages.text, text_idx, side) for side in ("left", "right")
        )
        segment = low + (ends - words.bounds[text_idx]) // SEGMENT_WORDS
        return np.vstack(
            [
                np.column_stack([np.clip(segment - lag, low, high - 1), starts, stops])
                for lag in (0, 1)
            ]
        )

    def pairs(self, hits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Expand `hits` into document and item passage pairs, in bounded batches even for common n-grams."""
        rows, starts, stops = hits.T
        for batch_start, batch_end in pairwise(
            run_offsets(lengths_to_offsets(stops - starts)[:-1] // _SCORES_PER_BATCH)
        ):
            counts = stops[batch_start:batch_end] - starts[batch_start:batch_end]
            entries = np.repeat(
                starts[batch_start:batch_end], counts
            ) + positions_within_runs(counts)
            yield np.repeat(rows[batch_start:batch_end], counts), self.targets[entries]


@dataclass(frozen=True)
class _ItemIndex:
    """Search index over one block of benchmark items, storing passages as latent vectors and word hashes."""

    settings: LeakSettings
    space: LatentSpace
    item_ids: pa.Array
    item_lengths: np.ndarray
    answers: list[bytes]
    words_needed: np.ndarray
    mentions_needed: np.ndarray
    item_of: np.ndarray
    patterns: np.ndarray
    directions: np.ndarray
    norms: np.ndarray
    anchors: _Anchors

    @classmethod
    def build(
        cls, items: pa.Table, space: LatentSpace, settings: LeakSettings
    ) -> "_ItemIndex":
        item_ids, texts, answer_texts = (
            items[name].combine_chunks() for name in ("item_id", "text", "answer")
        )
        words = tokenize_normalized(texts)
        answer_words = tokenize_normalized(answer_texts)
        answers = [
            answer_words.of_text(item).tobytes()
            or words.of_text(item)[-_TRAILING_WORDS:].tobytes()
            for item in range(len(items))
        ]
        is_short = (words.counts < settings.min_words) & (answer_words.counts > 0)
        words_needed = np.where(is_short, words.counts, settings.min_words)
        mentions_needed = np.ones(len(items), int)
        for item in np.flatnonzero(is_short):
            mentions_needed[item] += words.of_text(item).tobytes().count(answers[item])

        passages = Passages.of(words)
        patterns = _word_windows(
            words, passages.text, passages.first_word, PASSAGE_WORDS
        )
        unit_vectors, norms = _normalize_vectors(space.embed(passages))
        anchors = _Anchors.build(
            patterns,
            settings.min_words,
            np.flatnonzero(is_short[passages.text]),
            space.weights,
        )
        item_fields = item_ids, words.counts, answers, words_needed, mentions_needed
        return cls(
            settings,
            space,
            *item_fields,
            passages.text,
            patterns,
            unit_vectors,
            norms,
            anchors
        )

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Search all document passages and yield the verified matches."""
        for batch in split_by_text_bytes(batches):
            words = tokenize_normalized(batch["text"])
            passages = Passages.of(words)
            for rows, targets, cosines in self._candidates(words, passages):
                text_idx = passages.text[rows]
                first_word = passages.first_word[rows]
                lcs_share, answer_found, is_leak = self._confirm(
                    words, text_idx, first_word, targets
                )
                columns = {
                    "key": batch["key"].take(text_idx),
                    "item_id": self.item_ids.take(self.item_of[targets]),
                    "lcs_share": lcs_share,
                    "answer_found": answer_found,
                    "cosine": cosines.astype(np.float64),
                    "first_word": first_word,
                }
                yield pa.record_batch(columns).filter(is_leak)

    def _candidates(
        self, words: Words, passages: Passages
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield bounded batches of (document passage, item passage, cosine), retrieved by similarity or anchor."""
        unit_vectors, norms = _normalize_vectors(self.space.embed(passages))
        hits = self.anchors.hits(words, passages)
        n_targets = max(len(self.directions), 1)
        batch_size = _SCORES_PER_BATCH // n_targets + 1
        for start in range(0, len(unit_vectors), batch_size):
            cosines = unit_vectors[start : start + batch_size] @ self.directions.T
            is_candidate = cosines >= self.settings.min_cosine
            rows, targets = np.divmod(np.flatnonzero(is_candidate), n_targets)
            projections = cosines[rows, targets] * norms[rows + start]
            is_candidate[rows, targets] = (
                projections >= self.settings.min_coverage * self.norms[targets]
            )
            for rows, targets in self.anchors.pairs(
                hits[(hits[:, 0] >= start) & (hits[:, 0] < start + batch_size)]
            ):
                is_candidate[rows - start, targets] = True

            candidate_idx = np.flatnonzero(is_candidate)
            for offset in range(0, len(candidate_idx), _CANDIDATES_PER_BATCH):
                rows, targets = np.divmod(
                    candidate_idx[offset : offset + _CANDIDATES_PER_BATCH], n_targets
                )
                yield rows + start, targets, cosines[rows, targets]

    def _confirm(
        self,
        words: Words,
        text_idx: np.ndarray,
        first_word: np.ndarray,
        targets: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Align each item passage with its candidate, extended by one segment per side, then check for the answer."""
        patterns = self.patterns[targets]
        context = _word_windows(
            words,
            text_idx,
            first_word - SEGMENT_WORDS,
            PASSAGE_WORDS + 2 * SEGMENT_WORDS,
        )
        lcs_share, lcs_length = weighted_lcs(
            patterns, self.space.weights.of(patterns), context
        )
        meets_min_length = lcs_length >= self.words_needed[self.item_of[targets]]

        answer_found = np.zeros(len(targets), bool)
        for i in np.flatnonzero(
            meets_min_length & (lcs_share >= self.settings.min_lcs_share_with_answer)
        ):
            item = self.item_of[targets[i]]
            radius = (
                self.item_lengths[item]
                + len(self.answers[item]) // words.hashes.itemsize
                + 2 * PASSAGE_WORDS
            )
            nearby_words = words.of_text(text_idx[i])[
                max(first_word[i] - radius, 0) : first_word[i] + radius
            ]
            answer_found[i] = (
                nearby_words.tobytes().count(self.answers[item])
                >= self.mentions_needed[item]
            )
        is_lcs_match = (lcs_length >= self.settings.min_words) & (
            lcs_share >= self.settings.min_lcs_share
        )
        return lcs_share, answer_found, answer_found | is_lcs_match


def _normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return vectors / np.maximum(norms, np.finfo(np.float32).tiny)[:, None], norms


def _word_windows(
    words: Words, text_idx: np.ndarray, first_word: np.ndarray, width: int
) -> np.ndarray:
    """Return a row of `width` word hashes from each offset, zero-padded outside the bounds of its text."""
    positions = first_word[:, None] + np.arange(width)
    in_bounds = (positions >= 0) & (positions < words.counts[text_idx, None])
    return (
        words.hashes[(words.bounds[text_idx, None] + positions) * in_bounds] * in_bounds
    )
