import re

import pytest

from callaudit.llm import queries
from callaudit.llm.decontamination import flag_contaminated
from tests.helpers import Snapshot, assert_same_rows, nulls_first, values
from tests.llm.brute_force import shingles
from tests.llm.made_up import TextGenerator, documents, make_edge_case_corpus


def brute_force_contamination(rows, items):
    def get_shingles(text):
        return shingles(
            re.findall(r"[a-z0-9\x80-\U0010ffff]+", (text or "").lower()), 5
        )

    shingled_items = [(item_id, get_shingles(text)) for item_id, text in items]
    for doc_id, doc_shingles in ((doc_id, get_shingles(text)) for doc_id, text in rows):
        matches = [
            (item_id, containment)
            for item_id, item_shingles in shingled_items
            if item_shingles
            and (containment := len(item_shingles & doc_shingles) / len(item_shingles))
            >= 0.8
        ]
        yield {
            "doc_id": doc_id,
            "contaminated": bool(matches),
            "item_ids": sorted(dict(matches), key=nulls_first),
            "containment": max(
                (containment for _, containment in matches), default=0.0
            ),
        }


@pytest.mark.parametrize("block_bytes", [1 << 25, 20_000])
def test_detects_contamination_across_item_and_document_sizes(spark, block_bytes):
    generator = TextGenerator(7)
    items = [
        (item_id, generator.prose(size, "fr"))
        for item_id, size in enumerate([3, 5, 6, 9, 13, 20, 21, 37, 60, 69, 200, 900])
    ]
    items += [
        items[5],
        (5, generator.prose(30)),
        (None, generator.prose(30)),
        (90, None),
        (91, " ?"),
    ]
    rows = make_edge_case_corpus()
    for _, item in items[:-2]:
        truncated = " ".join(item.split()[: len(item.split()) * 6 // 10])
        for variant in (item, f'"{item.upper()}"', generator.edit(item, 1), truncated):
            rows.append(
                (
                    len(rows) + 1000,
                    f"{generator.prose(generator.choice([1, 50, 3000]))} {variant}\n{generator.prose(40)}",
                )
            )
    rows += [rows[-4], (None, items[0][1])]
    benchmark_df = spark.createDataFrame(items, "item_id bigint, text string")
    expected = list(brute_force_contamination(rows, items))
    assert_same_rows(
        flag_contaminated(
            documents(spark, rows), benchmark_df, block_bytes=block_bytes
        ),
        expected,
    )
    assert sum(values(expected, "contaminated")) > 35


def test_empty_benchmark_flags_no_documents(spark, corpus):
    rows, data_dir = corpus
    assert_same_rows(
        queries.contaminated_documents(spark, data_dir),
        brute_force_contamination(rows, []),
    )


def test_matches_brute_force_on_sample_documents(spark, data_root):
    sample = Snapshot(data_root / "sf0.01")
    expected = brute_force_contamination(
        values(sample["documents"], "doc_id", "text"),
        values(sample["benchmark"], "item_id", "text"),
    )
    assert_same_rows(queries.contaminated_documents(spark, sample.folder), expected)
