"""Test the pipeline on a corpus with one injected case per stage. The toxic word and the question are synthetic."""

import string

import pytest

import corpus_pipeline
from tests.llm.corpora import documents, generate_text
from tests.support import table, to_pandas, collect_sorted_tuples

BENCHMARK_QUESTION = "Which river flows through the old town of Frobnia in spring?"
REPEATED_PASSAGE = generate_text(900, 55)
LONG_TEXT = generate_text(901, 60_000)

CLEAN_TEXTS = {doc_id: generate_text(doc_id, 30) for doc_id in range(60)}
LABELS = [(doc_id, doc_id // 100) for doc_id in (*range(30), *range(100, 110))]
DOCUMENT_ROWS = [
    *(
        (doc_id, text, "xx", f"source{doc_id % 3}")
        for doc_id, text in CLEAN_TEXTS.items()
    ),
    *(
        (doc_id, f"{generate_text(doc_id, 30)} grobnak", "xx", "source0")
        for doc_id in range(100, 120)
    ),
    *[
        (200, LONG_TEXT, None, "source0"),
        (201, f"{LONG_TEXT} more"),
        (202, CLEAN_TEXTS[0]),
        (1, CLEAN_TEXTS[1], "xx", "source1"),
    ],
    *[
        (300, f"{generate_text(300, 200)} 1{REPEATED_PASSAGE}"),
        (301, f"{REPEATED_PASSAGE}2 {generate_text(301, 200)}"),
        (302, REPEATED_PASSAGE),
    ],
    (
        400,
        f"{generate_text(400, 30)} {BENCHMARK_QUESTION.upper().replace('RIVER', 'RIVR')}",
    ),
    *[(500, None), (501, ""), (None, generate_text(502, 30))],
]


def write_corpus(spark, data_dir, rows):
    tables = {
        "documents": documents(spark, rows),
        "labels": table(spark, "doc_id bigint, toxic bigint", LABELS),
        "benchmark": table(
            spark, "item_id bigint, text string", [(1, BENCHMARK_QUESTION)]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return data_dir


@pytest.fixture
def inputs(monkeypatch):
    """Capture each stage's input as a pandas DataFrame, keyed by stage name."""
    inputs_by_stage = {}

    def wrap_stage(name, stage):
        def spy_stage(spark, docs, sf_dir):
            inputs_by_stage[name] = to_pandas(docs)
            return stage(spark, docs, sf_dir)

        return name, spy_stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [wrap_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    return inputs_by_stage


def test_each_stage_removes_only_its_injected_case(spark, folder, inputs):
    mix_pdf = to_pandas(
        corpus_pipeline.run(spark, write_corpus(spark, folder, DOCUMENT_ROWS))
    ).fillna({"doc_id": -1})
    stage_inputs = list(inputs.values())
    stage_doc_ids = [set(docs.doc_id.fillna(-1)) for docs in stage_inputs]
    assert [
        before - after for before, after in zip(stage_doc_ids, stage_doc_ids[1:])
    ] == [
        set(range(100, 120)),
        {201, 202, 501},
        {302},
        {400},
    ]
    assert all(
        list(docs.columns) == list(stage_inputs[0].columns) for docs in stage_inputs
    )

    cleaned_pdf = (
        stage_inputs[-1]
        .fillna({"doc_id": -1})
        .set_index("doc_id", verify_integrity=True)
    )
    deduped_texts = {
        300: f"{generate_text(300, 200)} 1",
        301: f"2 {generate_text(301, 200)}",
    }
    assert cleaned_pdf.text.to_dict() == {
        **CLEAN_TEXTS,
        **deduped_texts,
        200: LONG_TEXT,
        500: None,
        -1: generate_text(502, 30),
    }
    assert cleaned_pdf.n_chars[300] == len(deduped_texts[300])

    word_counts = cleaned_pdf.text.str.split().str.len()
    assert mix_pdf.n_words.sum() == pytest.approx(1.5 * word_counts.sum(), abs=2)
    assert (
        mix_pdf.groupby("doc_id").n_words.sum() <= 2 * word_counts.dropna().sort_index()
    ).all()


def test_removes_repeats_over_fifty_words_regardless_of_byte_length(
    spark, folder, at_any_size
):
    min_passage = " ".join(string.ascii_letters[:51])
    fifty_words = " ".join(string.ascii_letters[:1:-1])
    outer_passage = f"{generate_text(1, 40)} {min_passage} {generate_text(2, 40)}"
    cases = [
        (f"one {min_passage} two", "one  two"),
        (f"drei\n{min_passage}\tfünf", "drei\n\tfünf"),
        (f"<{outer_passage}>", "<>"),
        (f"[{outer_passage}] {min_passage}", "[] "),
        (f"six {'Of ' * 52}seven", "six  seven"),
        *(
            (text, text)
            for text in (
                f"one {fifty_words} two",
                f"six {fifty_words} ten",
                "My " * 51,
                None,
                "",
            )
        ),
    ]
    docs = documents(spark, enumerate([*(text for text, _ in cases), min_passage]))
    deduped_df = corpus_pipeline.cut_repeated_passages(spark, docs, folder)
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == list(
        enumerate(text for _, text in cases)
    )


def test_pipeline_handles_empty_corpus(spark, folder):
    assert corpus_pipeline.run(spark, write_corpus(spark, folder, [])).isEmpty()
