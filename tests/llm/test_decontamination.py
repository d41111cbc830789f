import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm import decontamination
from ordermill.llm.decontamination import (
    drop_contaminated,
    min_substring_edit_distance,
    find_contamination,
)
from ordermill.llm.queries import benchmark_contamination, read_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    sorted_rows,
    executed_plan,
    random_text,
)

ITEMS_SCHEMA = "item_id long, text string"


def reference_best_match(item, text) -> tuple[int, int]:
    column = list(range(len(item) + 1))
    best = column[-1], 0
    for end, word in enumerate(text, 1):
        previous, column = column, [0]
        for row, item_word in enumerate(item):
            column.append(
                min(
                    previous[row] + (item_word != word),
                    previous[row + 1] + 1,
                    column[-1] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=90),
    st.lists(st.integers(0, 4), max_size=120),
)
def test_bit_parallel_edit_distance_matches_dynamic_programming(item, text):
    assert min_substring_edit_distance(item, text) == reference_best_match(item, text)


@pytest.mark.parametrize("block_bytes", [1 << 20, 700])
def test_find_contamination_matches_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    items = [
        (seed, random_text(seed, 6 + 7 * seed, vocabulary=3 + 40 * (seed % 2)))
        for seed in range(12)
    ]
    texts = [
        f"{random_text(seed, seed % 4 * 9, 3)} {apply_random_edits(items[seed % 12][1], seed, seed // 12 * (seed % 12 // 3 + 1))}"
        for seed in range(72)
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        candidates = [
            (
                reference_best_match(item.split(), text.split()),
                item_id,
                len(item.split()),
            )
            for item_id, item in items
        ]
        matches = sorted(
            (edits, item_id, item_words, end)
            for (edits, end), item_id, item_words in candidates
            if edits <= item_words // 5
        )
        expected.append((doc_id, bool(matches), matches))
    actual = find_contamination(
        documents(spark, enumerate(texts)), documents(spark, items, ITEMS_SCHEMA)
    ).collect()
    assert (
        sorted_rows(actual) == expected
        and 20 < sum(row.contaminated for row in actual) < 72
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 40])
def test_handles_edge_case_documents_and_benchmark_items(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    question = "Which river flows through the old town of Örebro?"
    items = [
        (1, question),
        (1, question),
        (2, None),
        (3, ""),
        (4, "ka"),
        (None, random_text(7, 10)),
    ]
    contaminated_rows = [
        (
            1,
            f"{random_text(1, 30_000)} “WHICH river\nflows—through the old town of örebro”",
        ),
        (2, random_text(7, 10)),
    ]
    partial_match_rows = [
        (3, "Which river flows through"),
        (4, "the old town of Örebro?"),
    ]
    docs = documents(spark, contaminated_rows + partial_match_rows + EDGE_CASE_ROWS)
    benchmark = documents(spark, items, ITEMS_SCHEMA)
    contaminated_df = (
        find_contamination(docs, benchmark)
        .filter("contaminated")
        .select("doc_id", "matches")
    )
    assert sorted_rows(contaminated_df.collect()) == [
        (1, [(0, 1, 9, 30_009)]),
        (2, [(0, None, 10, 10)]),
    ]
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns and sorted_rows(
        row[:2] for row in clean_df.collect()
    ) == sorted_rows(partial_match_rows + EDGE_CASE_ROWS)
    assert drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()
    assert find_contamination(documents(spark, []), benchmark).collect() == []


def test_finds_all_verbatim_matches_in_sample_corpus_without_shuffle(spark, data_root):
    tables = [
        read_table(spark, data_root / "sf0.01", name)
        for name in ("documents", "benchmark")
    ]
    docs, items = (table.collect() for table in tables)
    verbatim_matches = {
        (doc.doc_id, item.item_id)
        for doc in docs
        for item in items
        if item.text in doc.text
    }
    result_df = benchmark_contamination(spark, data_root / "sf0.01")
    assert "Exchange" not in executed_plan(find_contamination(*tables))
    assert verbatim_matches and verbatim_matches <= {
        (row.doc_id, match.item_id)
        for row in result_df.collect()
        for match in row.matches
    }


def test_multi_pass_matching_handles_duplicate_ids_and_leaves_no_udf_in_plan(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 100)
    items = [(seed, random_text(seed, 12)) for seed in range(3)]
    two_item_text = f"{items[0][1]} {items[1][1]}"
    rows = [
        (1, two_item_text),
        (1, two_item_text),
        (1, "clean"),
        (None, items[2][1]),
        (None, "clean"),
        (0, items[2][1]),
    ]
    result_df = find_contamination(
        documents(spark, rows), documents(spark, items, ITEMS_SCHEMA)
    )
    assert "EvalPython" not in executed_plan(result_df)
    expected = [(1, [0, 1]), (1, [0, 1]), (1, []), (None, [2]), (None, []), (0, [2])]
    assert sorted_rows(
        result_df.select("doc_id", "matches.item_id").collect()
    ) == sorted_rows(expected)


def test_matches_item_with_invalid_utf8(spark):
    # The item is corrupted on purpose.
    items = spark.createDataFrame(
        [(1, random_text(1, 10).encode() + b" \xff")], "item_id long, text binary"
    )
    result_df = find_contamination(
        documents(spark, [(7, random_text(1, 10))]),
        items.selectExpr("item_id", "string(text) text"),
    )
    assert result_df.collect() == [(7, True, [(0, 1, 10, 10)])]
