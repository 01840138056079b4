"""Test that decontamination detects injected benchmark items without flagging clean documents."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from blotter.llm import queries, spreading
from blotter.llm.corpus import sanitize_text
from blotter.llm.decontamination import (
    LeakSettings,
    find_leaks,
    flag_contaminated,
    weighted_lcs,
)
from blotter.llm.latent import (
    N_COLUMNS,
    PASSAGE_WORDS,
    LatentSpace,
    Passages,
    TermWeights,
    encode_texts,
    extract_passage_terms,
)
from blotter.llm.words import tokenize_normalized
from tests.llm.samples import (
    make_edge_case_documents,
    documents,
    generate_text,
    reworded,
    read_sample_rows,
    table,
)
from tests.shuffles import counting_shuffles


def normalize_text(text: str) -> str:
    return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "


def test_sample_document_flags_match_substring_search(spark, medium_data):
    items = [
        normalize_text(text)
        for (text,) in read_sample_rows(medium_data, "benchmark", "text")
    ]
    texts = {
        doc_id: normalize_text(text)
        for doc_id, text in read_sample_rows(medium_data, "documents", "doc_id", "text")
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(expected.values())
    result = queries.contaminated_documents(spark, medium_data).collect()
    assert {row.doc_id: row.contaminated for row in result} == expected


def test_detects_verbatim_and_paraphrased_items_when_benchmark_size_far_exceeds_rank(
    spark,
):
    items = [
        (item_id, generate_text(10_000 + item_id, 14 + item_id % 60))
        for item_id in range(2000)
    ]

    def make_contaminated_row(doc_id: int, passage: str) -> tuple:
        return (
            doc_id,
            f"{generate_text(doc_id, doc_id % 50)} {passage} {generate_text(-doc_id - 5000, 60)}",
        )

    verbatim = [
        make_contaminated_row(item_id, text.upper().replace(" ", ", "))
        for item_id, text in items[:200]
    ]
    paraphrased = [
        make_contaminated_row(item_id, reworded(text, len(text.split()) // 5, 0))
        for item_id, text in items[200:400]
    ]
    clean = [(doc_id, generate_text(doc_id, 300)) for doc_id in range(400, 700)]
    benchmark = table(
        spark,
        [*items, items[0], (None, None), (5000, ""), (5001, "solo")],
        "item_id long, text string",
    )
    corpus = documents(
        spark, [*verbatim, *paraphrased, *clean, *make_edge_case_documents()]
    )

    leaks = (
        find_leaks(corpus, benchmark, LeakSettings(block_bytes=400_000))
        .select("doc_id", "item_id")
        .collect()
    )
    assert all(doc_id == item_id < 400 for doc_id, item_id in leaks)
    assert sorted(doc_id for doc_id, _ in leaks if doc_id < 200) == list(range(200))
    assert sum(doc_id >= 200 for doc_id, _ in leaks) >= 0.95 * 200


def test_default_settings_detect_short_and_templated_items_in_large_benchmark(spark):
    prefix = generate_text(77, 8)
    items = [generate_text(10_000 + i, 8 + i % 13) for i in range(4500)]
    items += [f"{prefix} {generate_text(20_000 + i, 12)}" for i in range(500)]
    paraphrased = [
        (item_id, reworded(items[item_id], 3, item_id))
        for item_id in range(4500)
        if item_id % 13 >= 7
    ]
    injected_items = [*enumerate(items), *[(0, items[0])] * 300, *paraphrased]
    rows = [
        (i, f"{generate_text(i, i % 50)} {text} {generate_text(i + 50_000, 40)}")
        for i, (_, text) in enumerate(injected_items)
    ]
    clean = [(-seed, generate_text(seed, 100)) for seed in range(90_000, 90_300)]
    benchmark = table(spark, list(enumerate(items)), "item_id long, text string")

    leaks = {
        (row.doc_id, row.item_id)
        for row in find_leaks(documents(spark, [*rows, *clean]), benchmark).collect()
    }
    missed = [
        (doc_id, item_id) not in leaks
        for doc_id, (item_id, _) in enumerate(injected_items)
    ]
    n_missed_verbatim = sum(missed[: -len(paraphrased)])
    n_missed_paraphrased = sum(missed[-len(paraphrased) :])
    print(
        f"missed {n_missed_verbatim} of {len(missed) - len(paraphrased)} verbatim, {n_missed_paraphrased} of {len(paraphrased)} reworded"
    )
    assert n_missed_verbatim == 0
    assert n_missed_paraphrased <= 0.05 * len(paraphrased)
    assert all(doc_id >= 0 for doc_id, _ in leaks)


def test_detects_ngram_overlap_regardless_of_offset_or_cosine_similarity(spark):
    items = [
        (n_words, generate_text(500 + n_words, n_words))
        for n_words in (8, 17, 32, 33, 70)
    ]
    cases = [
        (item, n_before, n_after)
        for item in items
        for n_before in range(34)
        for n_after in (0, 40)
    ]
    rows = [
        (i, f"{generate_text(1, n_before)} {text} {generate_text(2, n_after)}")
        for i, ((_, text), n_before, n_after) in enumerate(cases)
    ]
    benchmark = table(spark, items, "item_id long, text string")
    leaks = find_leaks(
        documents(spark, rows), benchmark, LeakSettings(min_cosine=2.0)
    ).collect()
    expected = {(i, item_id, 1.0) for i, ((item_id, _), _, _) in enumerate(cases)}
    assert {(row.doc_id, row.item_id, row.lcs_share) for row in leaks} == expected


def test_loose_paraphrase_requires_nearby_answer(spark):
    question = [f"term{i}" for i in range(24)]
    paraphrase = " ".join(word if i % 2 else "other" for i, word in enumerate(question))
    rows = [
        (1, f"{paraphrase}? It is forty two."),
        (2, f"{paraphrase}? Nobody knows."),
        (None, f"{paraphrase} forty two"),
        (3, None),
    ]
    corpus = documents(
        spark,
        [*rows, *[(doc_id, generate_text(doc_id, 500)) for doc_id in range(10, 60)]],
    )
    benchmark = table(
        spark,
        [(7, " ".join(question), "Forty-two")],
        "item_id long, text string, answer string",
    )
    result = flag_contaminated(corpus, benchmark).collect()
    assert len(result) == 54
    assert {(row.doc_id, row.item_id) for row in result if row.contaminated} == {
        (1, 7),
        (None, 7),
    }


@pytest.mark.parametrize(
    "leak_settings", [LeakSettings(), LeakSettings(min_cosine=2.0)]
)
def test_short_item_requires_full_match_and_nearby_answer(spark, leak_settings):
    # These questions and answers are synthetic.
    items = [
        (1, "Who first mapped Zorbia?", "Ada Quill"),
        (2, "Tin or zinc?", "zinc"),
        (3, "Name one moon", None),
    ]
    passages = [
        "Who first mapped Zorbia? Ada Quill.",
        "Ada Quill is who first fully mapped Zorbia.",
        "Tin or zinc? Zinc.",
        "Who first mapped Zorbia? Nobody knows.",
        "Who mapped Zorbia? Ada Quill.",
        "Zorbia mapped first who? Ada Quill.",
        f"Who first mapped Zorbia? {generate_text(0, 200)} Ada Quill.",
        "Tin or zinc?",
        "Name one moon",
    ]
    rows = [
        (i, f"{generate_text(i, 30 + i)} {text} {generate_text(i + 50, 60)}")
        for i, text in enumerate(passages)
    ]
    benchmark = table(spark, items, "item_id long, text string, answer string")
    leaks = find_leaks(documents(spark, rows), benchmark, leak_settings).collect()
    assert {(row.doc_id, row.item_id) for row in leaks} == {(0, 1), (1, 1), (2, 2)}


def test_empty_benchmark_flags_nothing(spark):
    result = flag_contaminated(
        documents(spark, [(1, generate_text(1, 50))]),
        table(spark, [], "item_id long, text string"),
    )
    assert [row[:3] for row in result.collect()] == [(1, False, 0)]


def test_randomized_svd_captures_nearly_as_much_energy_as_exact_svd(spark):
    corpus = documents(
        spark,
        [(i, reworded(generate_text(i % 8, PASSAGE_WORDS), 3, i)) for i in range(160)],
    )
    weights = TermWeights.count(corpus)
    passages = extract_passage_terms(corpus)
    space = LatentSpace.fit(
        passages.selectExpr("terms", "1D AS norm").repartition(3), weights, rank=8
    )

    terms = np.array(
        [np.frombuffer(row.terms, np.uint64) for row in passages.collect()]
    )
    columns, values = weights.sparse_rows(terms)
    matrix = np.zeros((len(terms), N_COLUMNS))
    np.add.at(
        matrix,
        (np.arange(len(terms))[:, None], columns),
        values / np.linalg.norm(values, axis=1)[:, None],
    )
    exact_energy = np.linalg.eigvalsh(matrix @ matrix.T)[-8:].sum()
    assert ((matrix @ space.basis) ** 2).sum() == pytest.approx(exact_energy, rel=0.01)


def test_latent_space_is_fitted_on_all_passages_of_large_corpus(spark, fitted_spaces):
    words = [f"term{i}" for i in range(9)]
    choices = random.Random(0).choices
    texts = [
        " ".join(choices(choices(words, k=6), k=n_words))
        for n_words in [3, 40, 150_000, *[4000] * 100]
    ]
    benchmark = table(spark, [(1, " ".join(words))], "item_id long, text string")
    find_leaks(
        documents(spark, list(enumerate([*texts, *texts[3:9], None]))),
        benchmark,
        LeakSettings(rank=3),
    )
    (space,) = fitted_spaces
    used_columns = np.unique(
        space.weights.sparse_rows(tokenize_normalized(pa.array(words)).hashes)[0]
    )

    def mean_gram_matrix(texts: list[str]) -> np.ndarray:
        passages = Passages.of(tokenize_normalized(pa.array(texts)))
        terms = passages.segments[passages.first_segment[:, None] + [0, 1]].reshape(
            -1, PASSAGE_WORDS
        )
        columns, values = space.weights.sparse_rows(terms)
        values = values / np.linalg.norm(values.astype(float), axis=1)[:, None]
        matrix = np.column_stack(
            [(values * (columns == column)).sum(axis=1) for column in used_columns]
        )
        return matrix.T @ matrix / len(matrix)

    exact_basis = np.linalg.eigh(
        mean_gram_matrix(texts) + mean_gram_matrix([" ".join(words)])
    )[1][:, -3:]
    assert space.basis[used_columns] @ space.basis[used_columns].T == pytest.approx(
        exact_basis @ exact_basis.T, abs=1e-3
    )


def test_term_weights_include_duplicate_texts(spark):
    texts = [generate_text(1, 100)] * 5 + [
        generate_text(2, 3),
        "",
        generate_text(3, 70),
    ]
    corpus = documents(spark, list(enumerate(texts)))
    segments = Passages.of(tokenize_normalized(pa.array(texts))).segments
    terms, counts = np.unique(segments[segments != 0], return_counts=True)
    assert sorted(row.copies for row in encode_texts(corpus).collect()) == [1, 1, 5]
    assert TermWeights.count(corpus).of(terms) == pytest.approx(
        np.log1p((len(segments) + 1) / (counts + 1))
    )


def test_unique_texts_are_not_shuffled(spark):
    texts = [generate_text(seed, 1000) for seed in range(200)] + [
        generate_text(0, 1000)
    ] * 50
    with counting_shuffles(spark) as shuffle_metrics:
        encoded = encode_texts(documents(spark, list(enumerate(texts)))).collect()
    assert sorted(row.copies for row in encoded) == [1] * 199 + [51]
    assert 0 < shuffle_metrics.n_bytes < sum(len(row.codes) for row in encoded) / 10


@pytest.mark.parametrize("n_slots", [1, 7, None])
def test_deduplication_is_exact_despite_fingerprint_slot_collisions(
    spark, monkeypatch, n_slots
):
    if n_slots:
        monkeypatch.setattr(spreading, "_FINGERPRINT_SLOTS", n_slots)
    originals = [(seed, generate_text(seed, 20)) for seed in range(100)]
    reformatted = [
        (doc_id, text.upper().replace(" ", ", ")) for doc_id, text in originals[:30]
    ]
    corpus = documents(spark, [*originals, *make_edge_case_documents(), *reformatted])
    encoded = encode_texts(corpus.select(sanitize_text())).collect()
    # Among the edge-case documents, four have no words and two texts appear twice.
    assert sorted(row.copies for row in encoded) == [1] * (70 + 8) + [2] * (30 + 2)
    assert len({bytes(row.codes) for row in encoded}) == len(encoded)


def test_weighted_lcs_matches_brute_force():
    def is_subsequence(candidate: list[int], text: list[int]) -> bool:
        remaining = iter(text)
        return all(word in remaining for word in candidate)

    choices = random.Random(0).choices
    patterns, texts = (
        np.array([choices(range(1, 7), k=width) for _ in range(50)])
        for width in (7, 10)
    )
    lcs_ratios, _ = weighted_lcs(patterns, patterns * 1.0, texts)
    for pattern, text, lcs_ratio in zip(patterns.tolist(), texts.tolist(), lcs_ratios):
        max_weight = max(
            sum(subseq)
            for size in range(8)
            for subseq in combinations(pattern, size)
            if is_subsequence(subseq, text)
        )
        assert lcs_ratio == pytest.approx(max_weight / sum(pattern))
