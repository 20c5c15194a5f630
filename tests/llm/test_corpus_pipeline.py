import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    reference_token_ids,
    random_words,
    unpacked,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_pipeline_applies_every_stage(spark, tmp_path):
    def make_body(seed):
        return " ".join(random_words(seed, 150))

    # The email address is synthetic.
    expected_texts = {n: make_body(n) for n in range(5)} | {
        11: make_body(10).upper(),
        21: make_body(20),
        30: f"{make_body(30)} [EMAIL]",
    }
    input_texts = {n: f"{make_body(n)}\nAll rights reserved" for n in range(5)} | {
        7: "too short",
        8: None,
        10: make_body(10),
        11: make_body(10).upper(),
        20: f"{make_body(20)} and more",
        21: make_body(20),
        30: f"{make_body(30)} someone@mail.example",
    }
    rows = [
        (doc_id, text, "en", "site", len(text or ""))
        for doc_id, text in input_texts.items()
    ]
    make_df(spark, SCHEMA, rows).write.parquet(str(tmp_path / "documents.parquet"))

    chunks = collect_sorted(corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "ids")
    expected_ids = reference_token_ids(
        "word_bpe_49k.json", list(expected_texts.values()), end_id=2
    )
    assert [(doc_id, unpacked(ids)) for doc_id, ids in chunks] == list(
        zip(expected_texts, expected_ids, strict=True)
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", 2),
        ("exact_dedup", 9),
        ("near_dedup", 8),
        ("personal_data", 12),
    ],
)
def test_stage_preserves_input_columns_on_edge_case_rows(spark, name, kept):
    rows = [
        (*row, None, None, None)
        for row in [*EDGE_CASE_ROWS, *[(None, " ".join(random_words(1, 50)))] * 2]
    ]
    input_df = with_conflicting_columns(
        make_df(spark, SCHEMA, rows), "kept", "keep_id", "host"
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, input_df, "")
    assert result_df.dtypes == input_df.dtypes
    assert_conflicting_columns_preserved(result_df)
    assert collect_sorted(result_df, "kept") == [("mine",)] * kept


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    make_df(spark, SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
