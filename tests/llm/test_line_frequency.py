import re
from collections import Counter

from pyspark.sql.functions import col

from marketmart.llm.line_frequency import (
    QualityThresholds,
    evaluate_quality,
    filter_by_quality,
)
from marketmart.llm.text_signals import text_signals
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_numbered_documents,
    random_words,
    random_strings,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, make_df, collect_sorted


def make_documents_with_source(spark, rows):
    return make_df(spark, "doc_id long, text string, source string", rows)


def random_text(seed, num_words=30):
    return " ".join(random_words(seed, num_words))


def by_brute_force(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    num_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 20 or 100 * num_repeated_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
    )


def test_text_signals_match_brute_force(spark):
    texts = random_strings(
        ["a ", "a ", "a b ", "b\n", "\n", "\r", "\x0b", "\xa0 ", "📦#\t", "\x1c<\x0c"],
        1500,
        longest=50,
    )
    texts += ["a " * count for count in (7, 8, 9, 50_000)] + [
        text or "" for _, text in EDGE_CASE_ROWS
    ]
    actual = collect_sorted(
        make_numbered_documents(spark, texts).select(
            "doc_id", text_signals(col("text"))
        )
    )
    assert [tuple(signals) for _, signals in actual] == list(map(by_brute_force, texts))


def test_removes_boilerplate_line_only_from_hosts_where_it_is_frequent(
    spark, as_if_large
):
    footers = [
        "Page 1 of the Shop",
        "PAGE 22 of the shop!",
        "page 3 - of the  shop\r",
        "Page 4 of the shop",
    ]
    rows = [
        (n, f"{random_text(n)}\n\n{footer}\n---", "shop")
        for n, footer in enumerate(footers)
    ]
    rows += [
        (
            4,
            f"{random_text(4, 3)}\n"
            + "\n".join(f"Page {n} of the shop" for n in range(5)),
            "shop",
        )
    ]
    rows += [
        (10 + n, f"{random_text(10 + n)}\n{footer}", "blog")
        for n, footer in enumerate(footers)
    ]
    quality_df = evaluate_quality(make_documents_with_source(spark, rows))
    assert collect_sorted(
        quality_df, "doc_id", "n_removed_lines", "base_failed", "kept"
    ) == [
        *((n, 1, False, True) for n in range(4)),
        (4, 5, False, False),
        *((10 + n, 0, False, True) for n in range(4)),
    ]
    cleaned_rows = [(n, f"{random_text(n)}\n\n---", "shop") for n in range(4)]
    assert (
        collect_sorted(filter_by_quality(make_documents_with_source(spark, rows)))
        == cleaned_rows + rows[5:]
    )
    assert not any(
        node in get_executed_plan(quality_df) for node in ("Python", "Arrow", "Window")
    )


def test_line_frequency_threshold_scales_with_host_size(spark):
    rows = [
        (n, random_text(n) + "\nSubscribe" * (n < 5) + "\nCookies" * (n < 6), None)
        for n in range(20)
    ]
    quality_df = evaluate_quality(
        make_documents_with_source(spark, rows),
        limits=QualityThresholds(max_share=0.25),
    )
    assert collect_sorted(
        quality_df.filter("doc_id IN (0, 5, 6)"), "doc_id", "clean_text"
    ) == [
        (0, f"{random_text(0)}\nSubscribe"),
        (5, random_text(5)),
        (6, random_text(6)),
    ]


def test_line_frequency_threshold_is_capped_for_large_hosts(spark):
    rows = [
        (
            n,
            random_text(n, 3) + "\nSubscribe" * (n < 100) + "\nCookies" * (n < 101),
            "shop",
        )
        for n in range(12_000)
    ]
    quality_df = evaluate_quality(make_documents_with_source(spark, rows))
    assert collect_sorted(
        quality_df.filter("doc_id IN (0, 100)"), "doc_id", "clean_text"
    ) == [
        (0, f"{random_text(0, 3)}\nSubscribe"),
        (100, random_text(100, 3)),
    ]


def test_duplicate_documents_are_not_treated_as_boilerplate(spark):
    assert (
        filter_by_quality(
            make_documents_with_source(
                spark, [(n, random_text(1), "shop") for n in range(50)]
            )
        ).count()
        == 50
    )


def test_evaluates_every_edge_case_row(spark):
    rows = [(*row, None) for row in EDGE_CASE_ROWS] + [
        (None, random_text(1, 100_000), "shop")
    ] * 2
    quality_df = evaluate_quality(
        with_conflicting_columns(
            make_documents_with_source(spark, rows),
            "kept",
            "host",
            "removed",
            "n_words",
        )
    )
    assert_conflicting_columns_preserved(quality_df)
    assert (
        collect_sorted(quality_df, "kept", "host")
        == [(False, "mine")] * len(EDGE_CASE_ROWS) + [(True, "mine")] * 2
    )
    assert evaluate_quality(make_documents_with_source(spark, [])).collect() == []
