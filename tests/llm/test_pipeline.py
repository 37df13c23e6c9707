"""Tests for the pipeline on a synthetic corpus that exercises every stage."""

import pytest

import corpus_pipeline
from careframe.llm import queries
from careframe.sources.extracts import read_table
from careframe.sources.storage import materialize
from tests.llm.support import random_text, table
from tests.support import to_multiset

BENCHMARK_ITEM = random_text("item", 20)


def write_corpus(spark, output_dir, texts):
    documents = [
        (n, text, "up" if text and text.isupper() else "low", None, len(text or ""), 1)
        for n, text in texts
    ]
    labels = [(n, 1, int("wombat" in t.lower())) for n, t in texts[:200]]
    tables = {
        "documents": (
            "doc_id long, text string, lang string, source string, n_chars long, row int",
            documents,
        ),
        "labels": ("doc_id long, quality int, toxic int", labels),
        "benchmark": (
            "item_id long, text string",
            [(1, BENCHMARK_ITEM), (2, "Zb.")] if texts else [],
        ),
    }
    for name, (schema, rows) in tables.items():
        table(spark, schema, rows).coalesce(2).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Return each stage's output rows keyed by stage name, with the input rows under "documents"."""
    texts = [
        (n, random_text(n, 60, 300) + " wombat numbat" * (n % 10 == 1))
        for n in range(300)
    ]
    texts = [(n, text.upper() if n % 4 == 0 else text) for n, text in texts]
    texts += [
        (300, texts[2][1] + " end"),
        (301, f"{random_text(301, 60)} {BENCHMARK_ITEM}"),
        (302, BENCHMARK_ITEM),
        texts[3],
    ]
    texts += [(303, None), (304, ""), (None, random_text("no id", 60, 300))]
    # Use a very long text with few words so that it does not skew the language distribution.
    texts.append(
        (
            305,
            f"{random_text(305, 30, 300)} {'w' * 1_000_000} {random_text('end', 30, 300)}",
        )
    )
    source = write_corpus(spark, tmp_path_factory.mktemp("corpus"), texts)
    docs = read_table(spark, source, "documents")
    rows_by_stage = {"documents": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, source))
        rows_by_stage[name] = docs.collect()
    return rows_by_stage


def get_dropped_ids(results, from_stage, to_stage):
    return sorted(
        row[0]
        for row in (
            to_multiset(results[from_stage]) - to_multiset(results[to_stage])
        ).elements()
    )


def test_all_stages_except_last_preserve_columns(results):
    assert len({tuple(rows[0].asDict()) for rows in list(results.values())[:-1]}) == 1


def test_toxicity_filter_drops_only_toxic_documents(results):
    assert get_dropped_ids(results, "documents", "toxicity") == list(range(1, 300, 10))


def test_deduplication_drops_near_and_exact_duplicates(results):
    assert get_dropped_ids(results, "toxicity", "near_duplicates") == [3, 300]


def test_decontamination_removes_benchmark_passages(results):
    assert get_dropped_ids(results, "near_duplicates", "decontamination") == [301, 302]
    (cleaned_row,) = (
        row for row in results["decontamination"] if row.doc_id in (301, 302)
    )
    assert (cleaned_row.text, cleaned_row.n_chars) == (
        f"{random_text(301, 60)} ",
        len(random_text(301, 60)) + 1,
    )


def test_languages_are_balanced(results):
    language_counts = to_multiset((row.lang,) for row in results["mixing"])
    assert set(results["mixing"]) <= set(results["decontamination"])
    assert 0.85 < language_counts["up",] / language_counts["low",] < 1.15


def test_long_text_passes_filters_unchanged(results):
    (long_row,) = (row for row in results["decontamination"] if row.doc_id == 305)
    assert long_row in results["documents"]


def test_token_store_contains_every_resampled_row(results):
    assert to_multiset(row[:1] for row in results["token_ids"]) == to_multiset(
        row[:1] for row in results["mixing"]
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    source = write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, source, f"{tmp_path}/out").isEmpty()
    assert (tmp_path / "out" / "tokens" / "manifest" / "_SUCCESS").exists()


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    calls = []

    def keep_even_ids(spark, docs, source):
        calls.append(source)
        return docs.where("doc_id % 2 = 0")

    def raise_interrupted(spark, folder):
        raise InterruptedError

    stages = [("even", keep_even_ids), corpus_pipeline.STAGES[-1]]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    source = write_corpus(spark, tmp_path, [(n, "one two") for n in range(5)])
    output_dir = f"{tmp_path}/out"
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(queries, "read_token_store", raise_interrupted)
        corpus_pipeline.run(spark, source, output_dir)
    with pytest.raises(FileExistsError, match="resume"):
        corpus_pipeline.run(spark, source, output_dir)

    corpus_pipeline.main(["--input", source, "--output", output_dir, "--resume"])
    assert "token_ids" in capsys.readouterr().out
    tokens_df = corpus_pipeline.run(spark, source, output_dir, resume=True)
    assert to_multiset(tokens_df.select("doc_id", "start")) == to_multiset(
        [(0, 0), (2, 3), (4, 6)]
    )
    assert len(calls) == 1
    assert corpus_pipeline.build_stage_report(spark, source, output_dir).collect() == [
        (0, "documents", 5, 35, None),
        (1, "even", 3, 21, None),
        (2, "token_ids", 3, None, 9),
    ]
