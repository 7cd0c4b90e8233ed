import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from musterkit.llm import texts
from tests.helpers import collect_column, setting
from tests.llm.corpus import ascii_words


@settings(max_examples=300)
@given(st.lists(st.text("aBÉ \t\n\v\f\r\x1c\x85\xa0\0"), min_size=2))
def test_split_words_splits_on_ascii_whitespace_only(rows):
    words = texts.split_words(pa.array(rows).slice(1))
    actual = texts.split_into_lists(words.vocabulary.take(words.codes), words.lengths)
    assert actual.to_pylist() == [ascii_words(row) for row in rows[1:]]


def test_slice_batches_yields_each_row_once_without_truncation():
    rows = ["a" * n for n in (0, 3_000_000, 0, 600_000, 600_000, 1)]
    slices = texts.slice_batches([pa.record_batch({"text": rows})])
    sliced_rows = [batch["text"].to_pylist() for batch in slices]
    assert len(sliced_rows) > 2 and sum(sliced_rows, []) == rows


def test_sanitize_text_replaces_nulls_and_invalid_utf8(spark):
    df = spark.sql("SELECT explode(array(string(X'61FF'), NULL)) AS text")
    assert collect_column(df, texts.sanitize_text("text")) == ["a�", ""]


def test_use_small_batches_sets_batch_size_only_when_unset(spark):
    with setting(spark, texts.BATCH_BYTES_CONF_KEY, "9m"):
        texts.use_small_batches(spark)
        assert spark.conf.get(texts.BATCH_BYTES_CONF_KEY) == "9m"
        spark.conf.unset(texts.BATCH_BYTES_CONF_KEY)
        texts.use_small_batches(spark)
        assert spark.conf.get(texts.BATCH_BYTES_CONF_KEY) == str(2**21)
