"""Pipeline that converts raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory, and
returns the input of the next stage. All but the last preserve the columns of ``docs``, including
extra columns of any name. No stage truncates long texts, and empty input yields empty output.
"""

import argparse
from collections.abc import Sequence
from functools import partial, reduce
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careframe.llm import queries
from careframe.llm.benchmark_shards import LeakLimits
from careframe.llm.decontamination import decontaminate
from careframe.llm.mixing import fit_rates, resample
from careframe.llm.near_duplicates import drop_near_duplicates
from careframe.llm.toxicity import drop_toxic
from careframe.session import build_session
from careframe.sources.extracts import read_table
from careframe.sources.storage import (
    child_path,
    exists,
    is_write_complete,
    output_folder,
    archive_existing,
    temporary_steps,
)

# Shorter benchmark items, such as "No.", match uncontaminated text by chance.
MIN_PASSAGE_WORDS = 5

_STAGE_RESULTS_DIR = "stages"


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by the trained lexicon. Null and empty texts are kept."""
    return drop_toxic(docs, queries.train_toxicity_lexicon(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the smallest id in each group.

    One row is kept per duplicate id. Rows with a null id or no words are always kept.
    """
    return drop_near_duplicates(docs, percent=80)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match benchmark items, and drop documents that are mostly contaminated.

    A passage has at least five words, and n_chars is recomputed for modified texts. Rows with no
    matching passage, including those with null text, are unchanged.
    """
    nested_df = docs.select("text", F.struct("*").alias("row"))
    is_modified = F.col("text") != F.col("row.text")
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("row.n_chars"))
    updated_row = (
        F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    limits = LeakLimits(min_words=MIN_PASSAGE_WORDS)
    decontaminated_df = decontaminate(
        nested_df, read_table(spark, sf_dir, "benchmark"), limits
    )
    return decontaminated_df.select(updated_row.alias("row")).select("row.*")


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to balance languages and downweight low-quality text, preserving corpus size.

    Each document is dropped, kept, or duplicated with the same id. Documents with no words pass
    through unchanged.
    """
    classifier = queries.train_language_classifier(
        docs, read_table(spark, sf_dir, "labels")
    )
    return resample(
        docs, fit_rates(docs, classifier, queries.compute_balanced_weights(classifier))
    )


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write each row as token ids, and return its location, length and checksum in the token store.

    Null text is treated as empty, and duplicate rows are written once per occurrence.
    """
    return queries.write_and_read_tokens(docs, output)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("mixing", mix_domains),
    ("token_ids", write_tokens),
]


def run(
    spark: SparkSession, sf_dir: str, output: str | None = None, *, resume: bool = False
) -> DataFrame:
    """Run the stages on the documents table, materializing each result as Parquet for the next.

    Results are written to ``<output>/stages/<name>`` and tokens to ``<output>/tokens``. ``output``
    defaults to a new path in the session's shared directory. Reusing an output raises
    ``FileExistsError`` unless ``resume`` is set, which continues after the last completed stage.
    Resuming requires the input tables to be unchanged.
    """
    output = output_folder(spark, output)
    tokens_path = child_path(output, queries.TOKENS_FOLDER)
    if not resume and (
        exists(spark, child_path(output, _STAGE_RESULTS_DIR))
        or exists(spark, tokens_path)
    ):
        raise FileExistsError(
            f"{output} holds an earlier run; resume it, or name a new folder"
        )
    completed_stages = _load_completed_stages(spark, output)
    *_, docs = read_table(spark, sf_dir, "documents"), *completed_stages.values()
    remaining_stages = STAGES[len(completed_stages) :]
    for name, _ in remaining_stages:
        archive_existing(spark, child_path(output, _STAGE_RESULTS_DIR, name))
    for name, stage in remaining_stages:
        if stage is write_tokens:
            archive_existing(spark, tokens_path)
            stage = partial(write_tokens, output=output)
        with temporary_steps(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(child_path(output, _STAGE_RESULTS_DIR, name))
        docs = spark.read.schema(result.schema).parquet(
            child_path(output, _STAGE_RESULTS_DIR, name)
        )
    return docs


def build_stage_report(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Return step, stage, n_rows and n_chars for the input documents and each completed stage.

    The last stage has no text, so it reports n_tokens instead of n_chars.
    """

    def summarize_stage(step: int, name: str, df: DataFrame) -> DataFrame:
        size_col = "n_chars" if "n_chars" in df.columns else "n_tokens"
        totals_df = df.agg(
            F.count("*").alias("n_rows"), F.zeroifnull(F.sum(size_col)).alias(size_col)
        )
        return totals_df.select(
            F.lit(step).alias("step"), F.lit(name).alias("stage"), "*"
        )

    tables = {
        "documents": read_table(spark, sf_dir, "documents")
    } | _load_completed_stages(spark, output)
    summaries = (
        summarize_stage(step, *table) for step, table in enumerate(tables.items())
    )
    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), summaries
    ).orderBy("step")


def main(arguments: Sequence[str] | None = None) -> None:
    """Turn the documents of a corpus into training tokens, and show what each stage kept."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("--input", required=True, help="a folder, or catalog:<schema>")
    parser.add_argument(
        "--output", required=True, help="the folder for stages and tokens"
    )
    parser.add_argument(
        "--resume", action="store_true", help="go on with an interrupted run"
    )
    options = parser.parse_args(arguments)
    spark = build_session("careframe corpus pipeline")
    run(spark, options.input, options.output, resume=options.resume)
    build_stage_report(spark, options.input, options.output).show()


def _load_completed_stages(spark: SparkSession, output: str) -> dict[str, DataFrame]:
    """Load stage results keyed by name, stopping at the first missing or incomplete stage."""
    paths = {name: child_path(output, _STAGE_RESULTS_DIR, name) for name, _ in STAGES}
    completed_names = takewhile(
        lambda name: is_write_complete(spark, paths[name]), paths
    )
    return {name: spark.read.parquet(paths[name]) for name in completed_names}


if __name__ == "__main__":
    main()
