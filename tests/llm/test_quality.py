"""Test quality signals against reference counts and the label model on votes of known accuracy."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from loadcast.llm import quality
from loadcast.llm.text import text_or_empty
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, get_physical_plan

BASE_SIGNAL_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)

# Several kinds of synthetic low-quality text, and clean documents to mix them with.
LOW_QUALITY_TEXTS = [
    *(generate_text(seed, 120).replace(" ", " | ") for seed in range(100, 108)),
    *(generate_text(seed, 120).replace(" ", "### ") for seed in range(110, 118)),
    *("\n".join(f"{n * seed} {n + seed}" for n in range(60)) for seed in range(7, 11)),
]
CLEAN_TEXTS = [generate_text(seed, 60 + 9 * seed) for seed in range(80)]


def compute_reference_signals(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def test_signals_match_reference(spark):
    unique_words = [f"w{i}" for i in range(50)]
    texts = [
        *(
            "a a a",
            "a a a a",
            "a b c x a b c",
            "x\nx\nx \n \n \n\r\n\r\nx\r\nx\r",
            "<a> & #*$%|",
        ),
        *(" ".join(unique_words[:count]) for count in (49, 50)),
        *(" ".join(unique_words[:count] + unique_words[:15]) for count in (44, 45)),
        "spam ham " * 20_000,
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    scored_df = quality.score_quality(create_documents_df(spark, rows))
    expected = [(doc_id, *compute_reference_signals(text)) for doc_id, text in rows]
    assert_same_rows(
        scored_df.select("doc_id", *BASE_SIGNAL_COLUMNS).collect(), expected
    )
    assert scored_df.filter("base_failed AND kept OR kept IS NULL").isEmpty()


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = random.Random(3)
    good_accuracies = (0.97, 0.9, 0.8, 0.6)
    bad_accuracies = (0.9, 0.7, 0.85, 0.45)

    def sample_votes(is_good):
        true_label = quality.GOOD if is_good else quality.BAD
        return [
            (
                quality.ABSTAIN
                if rng.random() < 0.2
                else true_label if rng.random() < p else -true_label
            )
            for p in (good_accuracies if is_good else bad_accuracies)
        ]

    labels = [rng.random() < 0.7 for _ in range(30_000)]
    votes_df = spark.createDataFrame(
        pa.table({"votes": list(map(sample_votes, labels)), "truth": labels})
    )

    model = quality.fit_label_model(votes_df, 4)

    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.on_good + model.on_bad == pytest.approx(
        good_accuracies + bad_accuracies, abs=0.03
    )
    accuracy_df = votes_df.withColumn(
        "p", model.posterior(votes_df["votes"])
    ).selectExpr(
        "avg(int(truth = (p >= 0.5)))", "avg(int(truth != array_contains(votes, -1)))"
    )
    posterior_accuracy, all_must_pass_accuracy = accuracy_df.first()
    assert posterior_accuracy > 0.9 > 0.7 > all_must_pass_accuracy


def test_rejects_low_quality_text_but_tolerates_single_bad_vote(spark):
    unterminated_text = generate_text(200, 150).replace(".\n", "\n").rstrip(".")
    duplicate_line_text = "\n".join(
        ["So it goes.", generate_text(201, 90).replace("\n", " "), "So it goes."]
    )
    rows = list(
        enumerate(
            [unterminated_text, duplicate_line_text, *CLEAN_TEXTS, *LOW_QUALITY_TEXTS]
        )
    )
    scored = {
        row.doc_id: row
        for row in quality.score_quality(create_documents_df(spark, rows)).collect()
    }
    assert [scored[doc_id].kept for doc_id, _ in rows] == [
        text not in LOW_QUALITY_TEXTS for _, text in rows
    ]
    assert quality.BAD in scored[0].votes and quality.BAD not in scored[1].votes


def test_filter_preserves_clean_rows_without_low_quality_training_examples(spark):
    clean_rows = [*enumerate(CLEAN_TEXTS), (0, CLEAN_TEXTS[0]), (None, CLEAN_TEXTS[1])]
    docs_df = create_documents_df(spark, [*clean_rows, (1, "too short"), (None, None)])
    filtered_df = quality.drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df.select("doc_id", "text").collect(), clean_rows)


def test_signals_require_no_python_udf_or_shuffle(spark):
    texts_df = spark.range(3).selectExpr("string(id) AS text")
    plan = get_physical_plan(
        texts_df.select(quality.text_signals(text_or_empty("text")))
    )
    assert not re.search("Python|Arrow|Exchange", plan)


def test_empty_input_returns_no_rows(spark):
    assert quality.score_quality(create_documents_df(spark, [])).collect() == []
