"""Test stupid backoff scores against a recursive reference implementation."""

import math
import re
from collections import Counter

import pytest

from blotter.llm import queries
from blotter.llm.backoff import score_by_stupid_backoff
from tests.llm.samples import (
    make_edge_case_documents,
    documents,
    generate_text,
    read_sample_rows,
)

WORD_PATTERN = re.compile(
    r"[\u4000-\u9fff]|[a-z0-9\u00c0-\u1fff\u2080-\u2fff\u3040-\u3fff\ua000-\U0010ffff]+"
)


def words_of(text: str | None) -> tuple[str, ...]:
    return tuple(WORD_PATTERN.findall((text or "").lower()))


def ngram_counts(texts: list[str | None], order: int) -> Counter:
    return Counter(
        words[stop - length : stop]
        for words in map(words_of, texts)
        for stop in range(1, len(words) + 1)
        for length in range(min(order, stop) + 1)
    )


def brute_force_scores(
    rows: list[tuple], corpus: list[tuple] | None, order: int
) -> list[tuple]:
    totals = ngram_counts(
        [text for _, text in (rows if corpus is None else corpus)], order
    )

    def score(ngram: tuple, held_out: Counter) -> float:
        if not ngram:
            return 1 / max(totals[()] - held_out[()], 1)
        if totals[ngram] > held_out[ngram]:
            return (totals[ngram] - held_out[ngram]) / (
                totals[ngram[:-1]] - held_out[ngram[:-1]]
            )
        return 0.4 * score(ngram[1:], held_out)

    results = []
    for doc_id, text in rows:
        words, held_out = words_of(text), ngram_counts(
            [text] if corpus is None else [], order
        )
        scores = [
            score(words[max(stop - order, 0) : stop], held_out)
            for stop in range(1, len(words) + 1)
        ]
        results.append((doc_id, len(words), math.fsum(map(math.log10, scores))))
    return results


def assert_scores(result: list, expected: list[tuple]) -> None:
    def normalize_rows(rows) -> list[tuple]:
        return sorted(
            (str(doc_id), n_words, score) for doc_id, n_words, score, *_ in rows
        )

    actual_rows = normalize_rows(result)
    expected_rows = normalize_rows(expected)
    assert [row[:2] for row in actual_rows] == [row[:2] for row in expected_rows]
    assert [row[2] for row in actual_rows] == pytest.approx(
        [row[2] for row in expected_rows], rel=1e-10
    )


def test_sample_documents_match_leave_one_out_scores(spark, small_data):
    rows = read_sample_rows(small_data, "documents", "doc_id", "text")
    assert_scores(
        queries.backoff_scores(spark, small_data).collect(),
        brute_force_scores(rows, None, 3),
    )


@pytest.mark.parametrize(("order", "fan_out"), [(1, 100), (4, 3)])
def test_edge_cases_match_brute_force_across_blocks_and_fan_outs(spark, order, fan_out):
    rows = [
        *make_edge_case_documents(),
        *[(doc_id, generate_text(doc_id % 70, 80)) for doc_id in range(100)],
    ]
    result = score_by_stupid_backoff(
        documents(spark, rows), order=order, block_bytes=20_000, fan_out=fan_out
    ).collect()
    assert_scores(result, brute_force_scores(rows, None, order))
    assert all((row.perplexity is None) == (row.n_words == 0) for row in result)


def test_separate_corpus_matches_hand_computed_score(spark):
    corpus = documents(spark, [(1, "a b c"), (1, "a b d"), (2, "b c"), (3, None)])
    (row,) = score_by_stupid_backoff(
        documents(spark, [(1, "A b, c d zzz")]), corpus
    ).collect()
    expected = (2 / 8) * (2 / 2) * (1 / 2) * (0.4**2 * 1 / 8) * (0.4**3 * 1 / 8)
    assert row.log10_score == pytest.approx(math.log10(expected))
    assert row.perplexity == pytest.approx(expected ** (-1 / 5))
    assert (row.n_words, row.n_unknown_words, row.n_full_matches) == (5, 1, 3)


def test_empty_tables(spark):
    assert score_by_stupid_backoff(documents(spark, [])).collect() == []
    rows = [(1, "nothing to learn from")]
    result = score_by_stupid_backoff(documents(spark, rows), documents(spark, []))
    assert_scores(result.collect(), brute_force_scores(rows, [], 3))
