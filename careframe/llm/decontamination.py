"""Detect and remove benchmark contamination in training text.

Texts and benchmark items are tokenized into words of letters and digits, with A-Z lowercased. A
*window* is any ``max_words`` consecutive words of an item, or fewer if they already cover
``item_coverage`` of it. A word in a text is a *hit* if it falls inside an occurrence of a window.

The items are compiled into a suffix automaton and broadcast, so the corpus is scanned without a
shuffle. A benchmark larger than ``shard_bytes`` is split into shards of that size. The corpus is
then scanned once per shard, only contaminated texts are materialized, and their hits are joined
back once.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from careframe.functions.columns import get_unused_column_name
from careframe.llm.benchmark_shards import BenchmarkShards, LeakLimits, Shard
from careframe.llm.words import LETTER_OR_DIGIT, split_words
from careframe.llm.workers import make_text_udf
from careframe.operators.skew import lookup
from careframe.sources.storage import materialize, materialize_all

_WORD = re.compile(f"{LETTER_OR_DIGIT}+".encode())

_HIT_FIELDS = {
    "longest_match": pa.int64(),
    "spans": pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()})),
    "item_ids": pa.list_(pa.string()),
}
_LEAKS_TYPE = pa.struct(
    {"n_words": pa.int64(), "n_hit": pa.int64()}
    | _HIT_FIELDS
    | {"remainder": pa.string(), "rejoins": pa.bool_()}
)


def with_leaks(
    documents: DataFrame, benchmark: DataFrame, limits: LeakLimits = LeakLimits()
) -> DataFrame:
    """Add a ``leaks`` struct describing the overlap between each ``text`` and the benchmark.

    ``benchmark`` has item_id and text columns. The struct fields are n_words, n_hit, longest_match
    (longest run of words that a hit shares with a single item), spans (zero-based start and stop
    word offsets of the hits), item_ids (sorted, as strings) and remainder (the text with the spans
    removed; null if there are no spans).

    Null and empty texts have no words, and long texts are scanned in full. Items without words
    never match, duplicate items count once, and items with a null id match but are not listed. All
    rows and columns are preserved, except that an existing leaks column is overwritten. Either
    input may be empty.
    """
    shards = BenchmarkShards.build(benchmark, limits)
    *other_shard_ids, last_shard_id = shards.numbers
    df = documents.withColumn("leaks", _null_hits())
    if other_shard_ids:
        df = _join_by_text(
            df,
            _find_contaminated_texts(documents, shards, other_shard_ids),
            "hits",
            "leaks",
        )
    leaks = _scan(df.sparkSession, shards.broadcast(last_shard_id), F.col("leaks"))
    scanned = df.withColumn("leaks", leaks)
    return scanned.withColumn("leaks", F.col("leaks").dropFields("rejoins"))


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    limits: LeakLimits = LeakLimits(),
    max_hit_share: float = 0.5,
) -> DataFrame:
    """Remove the spans found by :func:`with_leaks` from ``text``, leaving no benchmark window.

    A document is dropped if more than ``max_hit_share`` of its words are hits, or if removing a
    span joins the surrounding words into a new match. All other rows are kept, including duplicates
    and rows with null ids or texts, and the schema is unchanged. Either input may be empty.
    """
    shards = BenchmarkShards.build(benchmark, limits)
    leaks_col = get_unused_column_name(documents, "leaks")
    if shards.numbers[1:]:
        df = _join_by_text(
            documents, _remove_leaked_spans(documents, shards), "leaks", leaks_col
        )
    else:
        shard = shards.broadcast(*shards.numbers)
        df = documents.withColumn(
            leaks_col, _scan(documents.sparkSession, shard, _null_hits())
        )
    leaks = F.col(leaks_col)
    should_drop = (leaks["n_hit"] > max_hit_share * leaks["n_words"]) | leaks["rejoins"]
    retained = df.where(~should_drop.eqNullSafe(True))
    return retained.withColumn("text", F.coalesce(leaks["remainder"], "text")).drop(
        leaks_col
    )


def _find_contaminated_texts(
    df: DataFrame, shards: BenchmarkShards, shard_ids: list[int]
) -> DataFrame:
    """Return each distinct ``text`` matching any given shard, with ``hits`` merged across shards."""

    def scan_shards() -> Iterator[DataFrame]:
        for shard_id in shard_ids:
            shard = shards.broadcast(shard_id)
            scanned = df.select(
                "text", _scan(df.sparkSession, shard, _null_hits()).alias("leaks")
            )
            contaminated = scanned.where("leaks.n_hit > 0")
            yield contaminated.select(
                "text", *(f"leaks.{name}" for name in _HIT_FIELDS)
            )
            shard.destroy()

    hits = F.struct(
        F.max("longest_match").alias("longest_match"),
        *(F.flatten(F.collect_set(name)).alias(name) for name in ("spans", "item_ids")),
    )
    return materialize_all(scan_shards()).groupBy("text").agg(hits.alias("hits"))


def _remove_leaked_spans(documents: DataFrame, shards: BenchmarkShards) -> DataFrame:
    """Compute ``leaks`` per contaminated ``text``, rechecking its remainder against all shards."""
    any_shard = shards.broadcast(shards.numbers[-1])
    leaks = _scan(documents.sparkSession, any_shard, F.col("hits")).alias("leaks")
    cleaned = materialize(
        _find_contaminated_texts(documents, shards, shards.numbers).select(
            "text", leaks
        )
    )
    any_shard.destroy()
    remainders = cleaned.select(F.col("leaks.remainder").alias("text"))
    remainder_hits = _find_contaminated_texts(remainders, shards, shards.numbers).toDF(
        "remainder", "hits"
    )
    rechecked = lookup(
        cleaned.select("*", "leaks.remainder"), remainder_hits, ["remainder"]
    )
    has_new_match = F.col("hits").isNotNull()
    return rechecked.withColumn(
        "leaks", F.col("leaks").withField("rejoins", has_new_match)
    )


def _join_by_text(
    df: DataFrame, lookup_df: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    """Join on the text hash and set ``output_col`` to ``value_col``, or null if unmatched."""
    digest_col = get_unused_column_name(df, "digest")
    temp_col = get_unused_column_name(df, "found")
    join_key = F.unhex(F.sha2("text", 256)).alias(digest_col)
    # Materialize the small lookup table so Spark knows its size and can choose a broadcast join.
    keyed_lookup = materialize(
        lookup_df.select(join_key, F.col(value_col).alias(temp_col))
    )
    joined = lookup(df.select("*", join_key), keyed_lookup, [digest_col])
    return joined.withColumn(output_col, F.col(temp_col)).drop(digest_col, temp_col)


def _null_hits() -> Column:
    return F.lit(None).cast(from_arrow_type(pa.struct(_HIT_FIELDS)))


def _scan(
    spark: SparkSession, shard: Broadcast[Shard], previous_hits: Column
) -> Column:
    """Build the leaks column by scanning ``text`` against a shard and merging ``previous_hits``."""

    def find_leaks(texts: pa.Array, hits: pa.Array) -> pa.Array:
        return _find_leaks(shard.value, texts, hits)

    return make_text_udf(spark, find_leaks, _LEAKS_TYPE)("text", previous_hits)


@dataclass
class _Hits:
    """Benchmark matches accumulated for a single text."""

    spans: list[tuple[int, int]] = field(default_factory=list)
    windows: set[int] = field(default_factory=set)
    item_ids: list[str] = field(default_factory=list)
    longest_match: int = 0


def _find_leaks(shard: Shard, texts: pa.Array, previous_hits: pa.Array) -> pa.Array:
    automaton = shard.automaton
    item_ids = shard.item_ids
    words = split_words(texts, LETTER_OR_DIGIT)
    hits_by_row: dict[int, _Hits] = defaultdict(_Hits)
    for row, leaks in enumerate(previous_hits.to_pylist()):
        if leaks and leaks["spans"]:
            spans = [(span["start"], span["stop"]) for span in leaks["spans"]]
            hits_by_row[row] = _Hits(
                spans, set(), leaks["item_ids"], leaks["longest_match"]
            )
    for row, offset, segment in automaton.stretches(words):
        for window, start, stop, match_length in automaton.occurrences(segment):
            hits = hits_by_row[row]
            hits.spans.append((offset + start, offset + stop))
            hits.windows.add(window)
            hits.longest_match = max(hits.longest_match, match_length)

    make_empty_result = partial(
        dict, n_hit=0, longest_match=0, spans=[], item_ids=[], rejoins=False
    )
    results = [
        make_empty_result(n_words=size)
        for size in (words.bounds[1:] - words.bounds[:-1]).tolist()
    ]
    for row, hits in hits_by_row.items():
        spans = _merge_spans(hits.spans)
        matched_ids = {
            item_ids[item]
            for window in hits.windows
            for item in automaton.items_with(window)
        }
        results[row] |= {
            "n_hit": sum(stop - start for start, stop in spans),
            "longest_match": hits.longest_match,
            "spans": spans,
            "item_ids": sorted(matched_ids.union(hits.item_ids) - {None}),
            "remainder": _remove_spans(texts[row].as_buffer().to_pybytes(), spans),
        }
    contaminated = [results[row] for row in hits_by_row]
    remainders = pa.array(
        [leaks["remainder"] for leaks in contaminated], pa.large_string()
    )
    for index, _, segment in automaton.stretches(
        split_words(remainders, LETTER_OR_DIGIT)
    ):
        contaminated[index]["rejoins"] |= any(automaton.occurrences(segment))
    return pa.array(results, _LEAKS_TYPE)


def _merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(stop, merged[-1][1])
        else:
            merged.append((start, stop))
    return merged


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> str:
    """Remove each span from the text, from its first word through its last."""
    first_indices = {start for start, _ in spans}
    last_indices = {stop - 1 for _, stop in spans}
    chunks, offset = [], 0
    for index, word in enumerate(_WORD.finditer(text.lower())):
        if index in first_indices:
            chunks.append(text[offset : word.start()])
        if index in last_indices:
            offset = word.end()
    return b"".join([*chunks, text[offset:]]).decode(errors="replace")
