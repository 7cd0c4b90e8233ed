import re
from random import Random

import pytest
from pyspark.sql.functions import lit

from musterkit import storage
from musterkit.llm.decontamination import drop_contaminated, find_contamination
from tests.helpers import assert_rows, make_df
from tests.llm.corpus import make_docs_df, apply_random_edits, generate_prose, shingles


def make_items_df(spark, rows):
    return make_df(spark, "item_id long, text string", rows)


def words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


@pytest.mark.parametrize("threshold", [0.75, 0.25])
def test_contamination_matches_brute_force(spark, threshold):
    rng = Random(3)
    template = generate_prose(rng, 7)
    items = [
        generate_prose(rng, n) for n in (3, 5, 6, 8, 9, 12, 13, 20, 21, 36, 37, 70, 200)
    ]
    items += [f"{template} {generate_prose(rng, 12)}" for _ in range(12)] + [
        None,
        "",
        "?!",
    ]
    docs = [None, "", template, *items, f"{generate_prose(rng, 50_000)} {items[2]}"]
    for item in items[:-3]:
        tokens = item.split()
        for variant in (
            item,
            apply_random_edits(rng, item, 1),
            " ".join(tokens[: -len(tokens) // 8]),
        ):
            docs.append(
                f"{generate_prose(rng, rng.randint(0, 300))} {variant} {generate_prose(rng, 9)}"
            )
        docs.append("!! ".join(tokens).upper())

    expected = []
    for item_id, item in enumerate(map(words, items[:-3])):
        item_shingles = shingles(item)
        for doc_id, doc in enumerate(map(words, docs)):
            n_matched = len(item_shingles & shingles(doc, min(5, len(item))))
            if n_matched >= threshold * len(item_shingles):
                expected.append(
                    (
                        doc_id,
                        item_id,
                        len(item_shingles),
                        n_matched,
                        n_matched / len(item_shingles),
                    )
                )
    assert {0.75, 1.0} < {row[-1] for row in expected}
    matches_df = find_contamination(
        make_docs_df(spark, docs),
        make_items_df(spark, enumerate(items)),
        threshold=threshold,
    )
    assert_rows(matches_df, expected)


def test_handles_null_ids_duplicate_ids_and_column_name_collisions(spark):
    items_df = make_items_df(
        spark, [(None, "a b c"), (1, "A b c"), (1, "A b c"), (1, "d e f g h i")]
    )
    rows = [
        (None, "x a b c"),
        (2, "a b c a b c"),
        (2, "a b c a b c"),
        (None, "b c"),
        (2, None),
    ]
    docs_df = make_docs_df(spark, rows).withColumns(
        {name: lit(0) for name in ("doc", "row", "item_id")}
    )
    matches_df = find_contamination(docs_df, items_df).select("doc_id", "item_id")
    assert_rows(matches_df, [(None, None), (None, 1), (2, None), (2, 1)])
    assert_rows(
        drop_contaminated(docs_df, items_df), [(*row, 0, 0, 0) for row in rows[3:]]
    )


@pytest.mark.parametrize(("docs", "items"), [([], [(1, "a")]), ([(1, "a")], [])])
def test_drops_no_documents_when_either_input_is_empty(spark, docs, items):
    assert_rows(
        drop_contaminated(make_docs_df(spark, docs), make_items_df(spark, items)), docs
    )


def test_plans_have_no_python_udfs_or_cross_joins(spark, monkeypatch):
    plans = []
    original_write_table = storage.write_table

    def record_plan_and_write(df, path):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write_table(df, path)

    monkeypatch.setattr(storage, "write_table", record_plan_and_write)
    find_contamination(make_docs_df(spark, ["a b"]), make_items_df(spark, [(1, "a b")]))
    assert plans and not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(plans)
    )
