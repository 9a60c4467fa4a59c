"""Tests for language identification, including accuracy on held-out documents."""

from __future__ import annotations

import random
import zlib

import pytest
import xxhash

from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import to_multiset, create_df, read_rows
from tidyroster.llm import language
from tidyroster.llm.queries import language_predictions

# Three synthetic languages. Two share an alphabet, and one has no spaces.
VOCABULARIES = {
    "aa": generate_text("aa", 300).split(),
    "bb": generate_text("bb", 300).split(),
    "cc": generate_text("cc", 300, "山川日月水火木金土人").split(),
}


def generate_language_text(lang, seed, num_words=60):
    separator = "" if lang == "cc" else " "
    return separator.join(random.Random(seed).choices(VOCABULARIES[lang], k=num_words))


def train_model(spark, rows, **options):
    return language.train_language_model(
        create_df(spark, "lang string, text string", rows), **options
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_language_text(lang, seed))
        for lang in VOCABULARIES
        for seed in range(40)
    ]
    invalid_rows = [(None, "unlabelled"), ("dd", None), ("ee", " 12 ")]
    return train_model(spark, [*rows, *[rows[0]] * 50, *invalid_rows])


def test_classifies_unseen_texts_regardless_of_formatting(spark, model):
    assert sorted(model.dictionaries) == list(VOCABULARIES)
    cases = [
        (lang, generate_language_text(lang, seed, 20))
        for lang in VOCABULARIES
        for seed in range(100, 110)
    ]
    cases += [(lang, max(VOCABULARIES[lang], key=len)) for lang in ("aa", "bb")]
    cases.append(("aa", generate_language_text("aa", 0).upper().replace(" ", "!! ")))
    cases.append(
        (
            "bb",
            f"{generate_language_text('aa', 0, 20)} {generate_language_text('bb', 0, 50_000)}",
        )
    )
    docs_df = create_documents_df(
        spark, [(doc_id, text) for doc_id, (_, text) in enumerate(cases)]
    )
    actual = sorted(language.identify_languages(docs_df, model).collect())
    assert [(row.lang_pred, row.rejected) for row in actual] == [
        (lang, False) for lang, _ in cases
    ]
    assert all(0.5 < row.score <= 1 for row in actual)


def test_drops_mixed_unknown_language_and_non_alphabetic_texts(spark, model):
    valid_rows = [
        (1, generate_language_text("aa", 1)),
        (1, generate_language_text("aa", 1)),
        (None, generate_language_text("bb", 1)),
    ]
    mixed = " ".join(
        word for pair in zip(VOCABULARIES["aa"], VOCABULARIES["bb"]) for word in pair
    )
    invalid_rows = [
        (2, mixed),
        (3, generate_text(3, 80, "абвгдежз")),
        (4, None),
        (5, "12 + 3 🙂"),
    ]
    actual_df = language.drop_unidentified(
        create_documents_df(spark, valid_rows + invalid_rows), model, min_margin=0.05
    )
    assert to_multiset(actual_df) == to_multiset(add_conflicting_columns(valid_rows))


def test_only_texts_without_letters_are_undetermined(spark, model):
    actual = language.identify_languages(
        create_documents_df(spark, make_edge_case_rows()), model
    ).collect()
    assert len(actual) == len(make_edge_case_rows())
    assert {row.doc_id for row in actual if row.lang_pred == "und"} == {
        9001,
        9002,
        9003,
        None,
    }


def test_tie_predicts_most_frequent_language_and_is_rejected(spark):
    tied_model = train_model(
        spark, [("yy", "same words"), ("zz", "same words"), ("zz", "Same words!")]
    )
    actual_df = language.identify_languages(
        create_documents_df(spark, [(1, "same words")]), tied_model
    )
    assert to_multiset(actual_df) == to_multiset([(1, "zz", 0.0, 0.0, True)])


def test_handles_empty_training_set_and_empty_input(spark, model):
    actual_df = language.identify_languages(
        create_documents_df(spark, [(1, "words")]), train_model(spark, [])
    )
    assert to_multiset(actual_df) == to_multiset([(1, "und", 0.0, 0.0, True)])
    assert (
        language.drop_unidentified(create_documents_df(spark, []), model).count() == 0
    )


def test_trains_on_languages_with_mostly_duplicate_rows(spark):
    rows = (
        [("aa", generate_language_text("aa", 0))] * 500
        + [("bb", None)] * 500
        + [("bb", generate_language_text("bb", 0))]
    )
    assert sorted(train_model(spark, rows, sample_documents=3).dictionaries) == [
        "aa",
        "bb",
    ]


@pytest.mark.parametrize("wanted", [1, 2_000])
def test_hash_sampling_bounds_candidates_for_skewed_language(spark, wanted):
    hash_expr = "xxhash64(least(id, 100000)) AS draw"
    hashes_df = spark.range(150_000).selectExpr(
        "if(id < 9, 'rare', 'common') AS lang", hash_expr
    )
    counts_df = create_df(
        spark, "lang string, texts bigint", [("rare", 9), ("common", 110_000)]
    )
    sampled_rows = language.sample_smallest_hashes(
        hashes_df, counts_df, wanted
    ).collect()
    all_rows = to_multiset(hashes_df)
    assert len(sampled_rows) < 2 * wanted + 200
    for lang in ("rare", "common"):
        expected = sorted(
            row_hash for row_lang, row_hash in all_rows if row_lang == lang
        )[:wanted]
        assert (
            sorted(row_hash for row_lang, row_hash in sampled_rows if row_lang == lang)[
                :wanted
            ]
            == expected
        )


def test_samples_distinct_texts_with_smallest_hashes(spark):
    words = sorted(set(generate_text("sample", 600).split()))
    hashes = {
        word: xxhash.xxh64_intdigest(word.encode(), 42) ^ 1 << 63 for word in words
    }
    trained_model = train_model(
        spark, [("aa", word) for word in words * 2], sample_documents=20
    )
    assert set(trained_model.dictionaries["aa"].decode().split()) == {
        *sorted(words, key=hashes.get)[:20]
    }


def test_raises_on_too_many_distinct_labels(spark):
    with pytest.raises(ValueError, match="more than 512"):
        train_model(
            spark, [(str(i), "word") for i in range(language.MAX_LANGUAGES + 1)]
        )


def test_query_is_accurate_on_held_out_documents(spark, sample_export):
    labels = {
        row["doc_id"]: row["lang"] for row in read_rows(sample_export, "documents")
    }
    actual = language_predictions(spark, sample_export).collect()
    assert sorted(row.doc_id for row in actual) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in actual
    )
    correct = [row.lang_pred == labels[row.doc_id] for row in actual if row.held_out]
    assert sum(correct) / len(correct) > 0.98
    assert sum(row.rejected for row in actual) / len(actual) < 0.02
