import re
import sys
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from musterkit.llm import language_id
from musterkit.llm.language_id import (
    LanguageSettings,
    drop_rejected,
    fit_languages,
    identify_languages,
    count_ngrams,
)
from musterkit.llm.queries import document_languages, in_fold
from musterkit.llm.texts import sliced_udf
from tests.helpers import assert_rows, make_df
from tests.llm.corpus import SYLLABLES, make_docs_df, generate_prose

LATIN_TO_CYRILLIC = str.maketrans("aeiouklmnprtvh", "аеиоуклмнпртвх")


def make_labelled_df(spark, rows):
    return make_df(spark, "lang string, text string", rows)


@pytest.fixture(scope="module")
def profiles(spark):
    """Fit profiles on data with a two-script language, 5% random labels and one heavily duplicated text."""
    rng = Random(7)
    rows = [("bb", None), ("bb", "123"), (None, "zzz"), ("mute", "")]
    for language in list(SYLLABLES) * 400:
        text = generate_prose(rng, rng.choice([2, 10, 60]), language)
        if language == "aa" and rng.random() < 0.3:
            text = text.translate(LATIN_TO_CYRILLIC)
        rows.append(
            (rng.choice(list(SYLLABLES)) if rng.random() < 0.05 else language, text)
        )
    rows += [("cc", generate_prose(rng, 10, "cc"))] * 600
    return fit_languages(
        make_labelled_df(spark, rows), settings=LanguageSettings(max_sample_rows=900)
    )


def identified(spark, profiles, texts):
    predictions_df = identify_languages(make_docs_df(spark, texts), profiles).sort(
        "doc_id"
    )
    return predictions_df.select("language.*").collect()


def test_identifies_held_out_texts_in_either_script(spark, profiles):
    rng, languages = Random(8), list(SYLLABLES) * 100
    texts = [
        generate_prose(rng, rng.randint(3, 80), language) for language in languages
    ]
    texts += [
        texts[0].translate(LATIN_TO_CYRILLIC),
        f"{texts[1]} {generate_prose(rng, 200_000, 'cc')}",
    ]
    predictions = identified(spark, profiles, texts)
    assert [row.lang for row in predictions] == [*languages, "aa", "cc"]
    assert all(0 < row.score <= 1 and not row.rejected for row in predictions)
    assert len(profiles.languages) > len(set(profiles.languages)) == 3


def test_unseen_language_is_rejected_but_still_labelled(spark, profiles):
    english = (
        "the quick brown fox jumps over the lazy dog while five boxing wizards jump"
    )
    for row in identified(
        spark, profiles, [english, "日本語の文章がここに書かれています" * 3]
    ):
        assert row.rejected and row.lang in SYLLABLES


def test_texts_without_letters_are_undetermined(spark, profiles):
    *no_letter_rows, alphanumeric_row = identified(
        spark, profiles, [None, "", " 12 ²! ", "0a1"]
    )
    assert set(map(tuple, no_letter_rows)) == {("und", 0.0, True)}
    assert alphanumeric_row.lang in SYLLABLES


def test_drop_rejected_leaves_accepted_rows_unchanged(spark, profiles):
    text = generate_prose(Random(9), 30)
    docs_df = make_docs_df(spark, [(1, text), (1, text), (None, text), (2, None)])
    docs_df = docs_df.withColumn("language", lit("mine"))
    assert_rows(
        drop_rejected(docs_df, profiles), [(i, text, "mine") for i in (1, 1, None)]
    )
    assert identify_languages(docs_df, profiles).columns == docs_df.columns


def test_ties_are_broken_alphabetically(spark):
    profiles = fit_languages(
        make_labelled_df(spark, [("y", "kalo mina"), ("x", "kalo mina")])
    )
    assert identified(spark, profiles, ["kalo"])[0].lang == "x"


def test_handles_empty_input_and_empty_training_set(spark, profiles):
    assert identified(spark, profiles, []) == []
    empty_profiles = fit_languages(make_labelled_df(spark, []))
    assert tuple(identified(spark, empty_profiles, ["kalo"])[0]) == ("und", 0.0, False)


def write_documents(spark, data_dir, rows):
    docs_df = make_df(spark, "doc_id long, lang string, text string", rows)
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    return docs_df


def make_edge_case_documents():
    """Return synthetic documents that include null, empty or duplicate ids, labels and texts."""
    rng = Random(10)
    rows = [
        (i, lang, generate_prose(rng, 20, lang))
        for i, lang in enumerate(list(SYLLABLES) * 50)
    ]
    for doc_id in (None, *range(10)):
        for text in (None, "", "12 !", rows[0][2]):
            rows += [(doc_id, "aa", text), (doc_id, None, text)]
    return [
        *rows,
        *rows[:20],
        (200, None, "the quick brown fox jumps over the lazy dog"),
    ]


@pytest.mark.parametrize(
    "rows", [make_edge_case_documents(), [(1, None, "kalo")], [(1, "aa", None)], []]
)
def test_scores_reused_from_fitting_match_recomputed_scores(spark, tmp_path, rows):
    docs_df = write_documents(spark, tmp_path, rows)
    recomputed_df = identify_languages(
        docs_df, fit_languages(docs_df.filter(~in_fold(0)))
    )
    expected = recomputed_df.select("doc_id", in_fold(0), "language.*").collect()
    assert Counter(document_languages(spark, str(tmp_path)).collect()) == Counter(
        expected
    )


def test_texts_scored_during_fitting_are_not_rescored(spark, tmp_path, monkeypatch):
    n_scored = spark.sparkContext.accumulator(0)

    def counting_udf(func, return_type):
        def wrapper(slices):
            for results in func(slices):
                n_scored.add(len(results))
                yield results

        return sliced_udf(wrapper, return_type)

    monkeypatch.setattr(language_id, "sliced_udf", counting_udf)
    write_documents(spark, tmp_path, [(i, "aa", "kalo mina") for i in range(100)])
    assert len(document_languages(spark, str(tmp_path)).collect()) == 100
    # The single distinct text is scored once more, as the sample used to evaluate the centroids.
    assert n_scored.value == 100 + 1


def test_exceeding_max_languages_raises(spark):
    with pytest.raises(ValueError, match="more than 1 languages"):
        labelled_df = make_labelled_df(spark, [("x", "a"), ("y", "b")])
        fit_languages(labelled_df, settings=LanguageSettings(max_languages=1))


def test_ngrams_ignore_case_punctuation_and_identifiers():
    features, counts = count_ngrams("ab ab", (2, 3))
    assert sorted(counts) == [1, 2, 2, 2, 2, 2]
    assert np.array_equal(count_ngrams("  AB!! | 9f3e ab.", (2, 3)), (features, counts))


def reference_ngram_counts(text, sizes):
    text = text.lower()
    words = re.sub("(?<![a-z0-9])[a-z]*[0-9][a-z0-9]*", " ", text)
    text = words if any(map(str.isalpha, words)) else text
    words = "".join(char if char.isalpha() else " " for char in text).split()
    padded_text = f" {' '.join(words)} " if words else ""
    counts = Counter()
    for size in sizes:
        for start in range(len(padded_text) - size + 1):
            ngram_hash = 0
            for char in padded_text[start : start + size]:
                ngram_hash = (
                    (ngram_hash ^ ord(char)) * int(language_id.HASH_MULTIPLIER) % 2**32
                )
            counts[ngram_hash >> 16] += 1
    return sorted(counts.items())


@pytest.mark.parametrize("sizes", [(2, 3, 4), (1, 6)])
def test_ngram_counts_match_reference_implementation(sizes):
    # Random strings of letters, digits and symbols, some with unusual lowercase mappings.
    rng = Random(11)
    for _ in range(1000):
        text = "".join(
            rng.choices("abzAZ09 _.\n\0éΣİ\u212a²٣日𐐀😀", k=rng.randint(0, 12))
        )
        assert list(zip(*count_ngrams(text, sizes))) == reference_ngram_counts(
            text, sizes
        )


def test_letter_lookup_table_matches_isalpha_and_is_cached(monkeypatch):
    all_chars = map(chr, range(sys.maxunicode + 1))
    assert language_id._build_letter_table().tolist() == [
        char.isalpha() for char in all_chars
    ]
    monkeypatch.delattr(np.strings, "isalpha")
    assert list(zip(*count_ngrams("Ça va?", (2,)))) == reference_ngram_counts(
        "Ça va?", (2,)
    )


def test_idf_counts_each_feature_once_per_document(spark):
    texts = ["kalo kalo kalo"] * 700 + ["mina 9f3e kalo", "0a1", "12 !", "", None]
    doc_frequencies = np.zeros(language_id.N_FEATURES)
    for text in texts:
        doc_frequencies[
            [feature for feature, _ in reference_ngram_counts(text or "", (2, 3, 4))]
        ] += 1
    expected = (1 + np.log((1 + len(texts)) / (1 + doc_frequencies))).astype(np.float32)
    profiles = fit_languages(
        make_labelled_df(spark, [("aa", text) for text in texts]).coalesce(1)
    )
    assert np.array_equal(profiles.idf, expected)


def test_feature_presence_is_computed_without_sorting(monkeypatch):
    expected, _ = count_ngrams("kalo mina kalo", (2, 3))
    monkeypatch.delattr(np, "sort")
    presence_mask = language_id._feature_presence("kalo mina kalo", (2, 3))
    assert np.array_equal(np.flatnonzero(presence_mask), expected)
