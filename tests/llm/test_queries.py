"""Tests for the corpus queries, run against the provided datasets."""

import hashlib
import html
import re
import zlib
from functools import partial

import pandas as pd
import pytest
from sentencepiece import SentencePieceProcessor

from musterkit.llm import cli, queries, queries_sql
from musterkit.llm.pieces import read_model
from tests.helpers import assert_matches_sql, assert_rows, read_rows
from tests.llm.corpus import ascii_words, make_docs_df


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def join_documents(result_df, data_dir):
    documents_pdf = pd.DataFrame(read_rows(data_dir, "documents"))
    joined_pdf = result_df.toPandas().merge(documents_pdf, on="doc_id", validate="1:1")
    assert len(joined_pdf) == len(documents_pdf)
    return joined_pdf.assign(
        fold=[zlib.crc32(str(doc_id).encode()) % 5 for doc_id in joined_pdf.doc_id]
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.benchmark_contamination, queries_sql.CONTAMINATION_SQL),
        (queries.archived_pages, queries_sql.ARCHIVED_RECORDS_SQL),
        (queries.nearest_embeddings, queries_sql.HAMMING_NEIGHBORS_SQL),
        (queries.near_duplicate_groups, queries_sql.DOCUMENT_GROUPS_SQL),
        (
            partial(queries.near_duplicate_groups, count_links=True),
            queries_sql.LINKED_DOCUMENTS_SQL,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, medium_dir, query, sql):
    assert_matches_sql(query(spark, medium_dir), sql, medium_dir)


def test_language_model_outperforms_baseline_on_held_out_documents(spark, medium_dir):
    pdf = join_documents(queries.language_model_scores(spark, medium_dir), medium_dir)
    held_out_pdf = pdf[pdf.held_out]
    assert pdf.held_out.equals(pdf.fold == 1)
    assert pdf.n_tokens.tolist() == [len(ascii_words(text)) + 1 for text in pdf.text]
    assert set(pdf.train_tokens) == {pdf.n_tokens.sum() - held_out_pdf.n_tokens.sum()}
    assert held_out_pdf.base_score.sum() < held_out_pdf.score.sum() < 0


def test_language_id_is_accurate_on_held_out_documents(spark, medium_dir):
    pdf = join_documents(queries.document_languages(spark, medium_dir), medium_dir)
    assert pdf.held_out.equals(pdf.fold == 0)
    assert (pdf.lang_pred == pdf.lang)[pdf.held_out].mean() > 0.98
    assert pdf.rejected.mean() < 0.002


def test_detects_all_token_assignments_without_false_positives(spark, medium_dir):
    pdf = join_documents(queries.document_secrets(spark, medium_dir), medium_dir)
    assert pdf.n_assign.sum() > 0
    for row in pdf.itertuples():
        spans = [
            match.span(1) for match in re.finditer(r'(?i)(token = "\w+)"', row.text)
        ]
        assert re.findall(r"assign:\d+:\d+", row.spans) == [
            f"assign:{a}:{b}" for a, b in spans
        ]
        assert (row.n_assign, row.base_sha256) == (len(spans), sha256(row.spans))


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    # These credentials are fake.
    hex_secret = "0123456789abcdef01234567"
    access_key = "AKIA" + "B" * 16
    cases = [
        (f'😀 Token = "{hex_secret}"', 1, 0, 1, "assign:2:35,hex:11:35"),
        (f"'API_KEY':'{access_key}' apikey=abcde", 1, 1, 0, "assign:1:31,access:11:31"),
        (f"{hex_secret}apikey: abcdef", 1, 0, 1, "hex:0:25,assign:24:38"),
        (
            f"passwd=x{hex_secret} secret:abcdef",
            2,
            0,
            1,
            "assign:0:32,hex:8:32,assign:33:46",
        ),
        ("token: token: abcdefgh", 0, 0, 0, ""),
        (None, 0, 0, 0, ""),
    ]
    make_docs_df(spark, [case[0] for case in cases]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = sorted(queries.document_secrets(spark, str(tmp_path)).collect())
    for row, (_, *counts, spans) in zip(rows, cases, strict=True):
        assert row[1:5] == (*counts, sha256(spans))
        assert (
            ",".join(re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans)) == spans
        )


def test_main_text_matches_article_element(spark, medium_dir):
    expected = []
    for page in read_rows(medium_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(queries.page_main_texts(spark, medium_dir), expected)


def test_shards_are_balanced_and_adding_one_moves_few_documents(
    spark, medium_dir, tmp_path
):
    pdf, resharded_pdf = (
        join_documents(
            queries.document_shards(spark, medium_dir, n_shards, str(tmp_path)),
            medium_dir,
        )
        for n_shards in (40, 41)
    )
    assert pdf["size"].tolist() == [len(text.encode()) + 16 for text in pdf.text]
    assert pdf.text_crc32.tolist() == [zlib.crc32(text.encode()) for text in pdf.text]
    shard_sizes = pdf.groupby("shard")["size"].sum()
    assert (
        list(shard_sizes.index) == list(range(40))
        and shard_sizes.max() / shard_sizes.min() < 1.02
    )
    assert all(
        sorted(rows.slot) == list(range(len(rows))) for _, rows in pdf.groupby("shard")
    )
    assert 0.9 < len(pdf.merge(resharded_pdf, on=["doc_id", "shard"])) / len(pdf) < 1


def test_document_pieces_match_sentencepiece(spark, medium_dir):
    reference = SentencePieceProcessor(model_proto=read_model())
    expected = []
    for doc in read_rows(medium_dir, "documents"):
        ids = reference.encode(doc["text"])
        digests = sha256(",".join(map(str, ids))), sha256(reference.decode(ids))
        expected.append((doc["doc_id"], len(ids), *digests))
    assert_rows(queries.document_pieces(spark, medium_dir), expected)


def test_cli_runs_query_and_saves_result(spark, small_dir, tmp_path):
    assert len(cli.JOBS) == 10
    cli.main(["nearest_embeddings", small_dir, "--k=2", f"--save={tmp_path}/found"])
    assert set(pd.read_parquet(tmp_path / "found")["rank"]) == {1, 2}
