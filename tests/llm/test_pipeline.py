"""End-to-end tests for the corpus pipeline. The documents and the secret are synthetic."""

from random import Random

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from musterkit.llm.pieces import read_model
from tests.helpers import assert_rows, make_df
from tests.llm.corpus import SYLLABLES, apply_random_edits, generate_prose

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row int, ids int"


def run_pipeline(spark, data_dir, rows, benchmark_rows):
    documents = [
        (i, text, lang, None, text and len(text) or 0, 7, 7) for i, text, lang in rows
    ]
    make_df(spark, DOCUMENTS_SCHEMA, documents).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    make_df(spark, "item_id long, text string", benchmark_rows).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return corpus_pipeline.run(spark, str(data_dir))


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    rng = Random(1)
    clean_rows = [
        (i, generate_prose(rng, 100, lang), lang)
        for i, lang in enumerate(list(SYLLABLES) * 40)
    ]
    clean_rows += [
        (None, generate_prose(rng, 50), "aa"),
        (200, generate_prose(rng, 50_000), None),
    ]
    benchmark_text = generate_prose(rng, 20)
    prefix = generate_prose(rng, 80)
    dirty_rows = [
        (301, None, "aa"),
        (302, "", None),
        (
            303,
            " ".join("".join(rng.choices("αβγδεζηθ", k=6)) for _ in range(100)),
            "aa",
        ),
        clean_rows[0],
        (304, clean_rows[1][1].upper(), "bb"),
        (305, apply_random_edits(rng, clean_rows[2][1], 1), "cc"),
        (
            306,
            f"{generate_prose(rng, 300)} {benchmark_text} {generate_prose(rng, 300)}",
            "aa",
        ),
        (307, f"{prefix} password: hunter22", "aa"),
    ]
    tokenizer = SentencePieceProcessor(model_proto=read_model())
    expected = []
    for doc_id, text, lang in [
        *clean_rows,
        (307, f"{prefix} password: [SECRET]", "aa"),
    ]:
        ids = tokenizer.encode(text)
        expected.append((doc_id, text, lang, None, len(text), 7, ids, len(ids)))
    assert_rows(
        run_pipeline(spark, tmp_path, clean_rows + dirty_rows, [(1, benchmark_text)]),
        expected,
    )


@pytest.mark.parametrize("rows", [[], [(None, None, None)]])
def test_empty_or_null_input_returns_no_rows(spark, tmp_path, rows):
    assert run_pipeline(spark, tmp_path, rows, []).collect() == []
