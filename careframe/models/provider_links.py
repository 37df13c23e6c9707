"""Record linkage of CRM records to reference providers using only name, specialty and city."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careframe.functions.columns import alias_columns, filled
from careframe.functions.dates import start_of_day
from careframe.functions.labels import first_matching_label
from careframe.functions.text import normalize_text, strip_accents
from careframe.models.outcomes import TEST_START_DATE
from careframe.models.regression import bucketize, with_probability
from careframe.operators.groups import first_per_group, with_group_totals
from careframe.operators.similarity import match_within_two_edits
from careframe.operators.skew import join_exploded, lookup, with_exists_flag
from careframe.plans.providers.systems import read_systems
from careframe.sources.storage import materialize

# Professional titles, stripped from names because the systems include them inconsistently.
CREDENTIALS = ("dds", "do", "dpm", "dr", "md", "np", "od", "pa", "phd", "rn")

# Minimum share of a name's information content that a token needs to count as informative.
INFORMATIVE_SHARE_THRESHOLD = 0.25

PROFILE_COLUMNS = ("name", "specialty", "city")


def provider_link_model(
    spark: SparkSession,
    source: str,
    *,
    test_from: dt.date = TEST_START_DATE,
    min_score: float = 0.1
) -> DataFrame:
    """Predict the reference NPI of every named CRM record, training on those linked by NPI.

    A record's own NPI is never a feature: it labels the records last updated before ``test_from``.
    The prediction is null if the best candidate scores below ``min_score``.
    """
    reference, crm = read_systems(spark, source, "reference", "crm").values()
    split_conditions = {
        "unlinked": ~F.col("linked"),
        "train": F.col("updated_at") < start_of_day(test_from),
    }
    named_crm = with_exists_flag(
        crm.where(filled("provider_name")), reference, ["npi"], "linked"
    )
    split = first_matching_label(split_conditions, default="test").alias("split")
    records = materialize(
        named_crm.select("crm_id", "npi", split, _normalized_profile().alias("own"))
    )
    valid_reference = reference.where(filled("npi", "provider_name"))
    providers = materialize(
        valid_reference.select("npi", _normalized_profile().alias("listed")).distinct()
    )

    features = _similarity_features()
    pairs = find_candidate_pairs(records, providers).select(
        "own", "listed", "predicted_npi", "namesakes", *alias_columns(features)
    )
    labeled_pairs = _add_match_label(
        materialize(pairs), records.where(F.col("split") == "train"), providers
    )
    scored_pairs = with_probability(
        materialize(labeled_pairs), list(features), "same", F.lit(True), "chance"
    )
    matches = scored_pairs.withColumn(
        "score", F.col("chance") / F.col("namesakes")
    ).where(F.col("score") >= min_score)
    best_matches = first_per_group(
        matches, ["own"], [F.desc("score"), "name_edits", "predicted_npi"]
    )
    return lookup(records, best_matches, ["own"]).select(
        "crm_id", "split", "predicted_npi", "score"
    )


def find_candidate_pairs(records: DataFrame, providers: DataFrame) -> DataFrame:
    """Pair each distinct record profile with every similar reference profile.

    Two profiles are similar if their names are within edit distance two, have the same letters or
    have the same two rarest tokens, or if they share an informative token as well as specialty and
    city. A token is *informative* if it carries a large share of its name's information content,
    unlike "family" in "Family Medicine Lund". Every similar profile is a candidate. Providers with
    identical profiles are indistinguishable, so they are grouped under the lowest NPI and counted
    in ``namesakes``.
    """
    record_profiles = records.select("own").distinct()
    reference_profiles = providers.groupBy("listed").agg(
        F.min("npi").alias("predicted_npi"), F.count("*").alias("namesakes")
    )
    record_names = record_profiles.withColumn(
        "query", _remove_spaces(F.col("own.name"))
    )
    reference_names = reference_profiles.withColumn(
        "known", _remove_spaces(F.col("listed.name"))
    )
    name_matches = match_within_two_edits(
        record_names.select("query"), reference_names.select("known")
    )
    edit_distance_pairs = name_matches.join(record_names, "query").join(
        reference_names, "known"
    )
    token_weights = materialize(
        _add_token_weights(
            record_profiles.select("own.name").union(
                reference_profiles.select("listed.name")
            )
        )
    )
    keyed_profiles = _with_blocking_keys(
        record_profiles, "own", token_weights
    ), _with_blocking_keys(reference_profiles, "listed", token_weights)
    blocking_pairs = join_exploded(*keyed_profiles, ["clue"])
    columns = ["own", *reference_profiles.columns]
    pairs = materialize(
        edit_distance_pairs.select(columns)
        .union(blocking_pairs.select(columns))
        .distinct()
    )
    return with_group_totals(
        pairs, ["own"], rivals=F.count("*"), closest=F.min(_mismatch_count())
    )


def _add_match_label(
    pairs: DataFrame, training_records: DataFrame, providers: DataFrame
) -> DataFrame:
    """Add the 0/1 label ``same``: whether the profiles share an NPI; null unless ``own`` is in training."""
    true_matches = (
        training_records.select("npi", "own").distinct().join(providers, "npi")
    )
    flagged_pairs = with_exists_flag(pairs, true_matches, ["own", "listed"], "same")
    return with_exists_flag(
        flagged_pairs, training_records, ["own"], "is_known"
    ).withColumn("same", F.when(F.col("is_known"), F.col("same").cast("int")))


def _normalized_profile() -> Column:
    """Return a struct of name, specialty and city, normalized for comparison."""
    normalized_name = strip_accents(normalize_text("provider_name"))
    given_name_first = F.regexp_replace(
        normalized_name, r"^([^\s,]+),\s*([^\s,]+)", "$2 $1"
    )
    tokens = F.regexp_extract_all(given_name_first, F.lit(r"[\p{L}\p{N}]+"), 0)
    name = F.array_join(F.array_except(tokens, F.lit(list(CREDENTIALS))), " ")
    return F.struct(
        *alias_columns(
            dict(
                zip(
                    PROFILE_COLUMNS,
                    (name, normalize_text("specialty"), normalize_text("city")),
                )
            )
        )
    )


def _name_token(name: Column, position: int) -> Column:
    return F.nullif(F.split_part(name, F.lit(" "), F.lit(position)), F.lit(""))


def _remove_spaces(name: Column) -> Column:
    return F.nullif(F.replace(name, F.lit(" ")), F.lit(""))


def _add_token_weights(names: DataFrame) -> DataFrame:
    """Return each distinct name with its IDF-weighted ``words``, rarest first, and their total ``bits``."""
    names = materialize(names.distinct())
    tokens = names.select("name", F.explode(F.split("name", " ")).alias("word"))
    idf = F.log2((names.count() + 1) / F.col("bearers"))
    return (
        with_group_totals(tokens, ["word"], bearers=F.count("*"))
        .groupBy("name")
        .agg(F.sort_array(F.collect_list(F.struct(idf.alias("bits"), "word")), False))
        .toDF("name", "words")
        .withColumn(
            "bits", F.aggregate("words.bits", F.lit(0.0), lambda acc, x: acc + x)
        )
    )


def _with_blocking_keys(
    df: DataFrame, profile_column: str, token_weights: DataFrame
) -> DataFrame:
    name, specialty, city = (F.col(profile_column)[field] for field in PROFILE_COLUMNS)
    rarest_tokens = [
        F.get("words", index) for index in range(int(1 / INFORMATIVE_SHARE_THRESHOLD))
    ]
    informative_tokens = (
        F.when(
            token["bits"] >= INFORMATIVE_SHARE_THRESHOLD * F.col("bits"), token["word"]
        )
        for token in rarest_tokens
    )
    blocking_keys = [
        # Sorting the letters makes this key robust to misplaced spaces and transposed letters or words.
        [F.array_join(F.sort_array(F.split(_remove_spaces(name), "")), "")],
        [rarest_tokens[0]["word"], rarest_tokens[1]["word"]],
        *([token, specialty, city] for token in informative_tokens),
    ]
    key_hashes = (
        F.when(filled(*key), F.xxhash64(F.lit(len(key)), *key)) for key in blocking_keys
    )
    weighted_df = lookup(df.withColumn("name", name), token_weights, ["name"])
    keyed_df = weighted_df.select(
        *df.columns, F.explode(F.array(*key_hashes)).alias("clue")
    )
    return keyed_df.where(filled("clue"))


def _mismatch_count() -> Column:
    """Count how many of a pair's name, specialty and city fields do not match."""
    field_matches = (
        F.col("own")[field] == F.col("listed")[field] for field in PROFILE_COLUMNS
    )
    return sum(F.when(is_match, 0).otherwise(1) for is_match in field_matches)


def _similarity_features() -> dict[str, Column]:
    """Return features that measure the similarity between a record and a provider."""
    record, provider = F.col("own"), F.col("listed")

    def bucketize_token_distance(position: int) -> Column:
        return bucketize(
            F.levenshtein(
                _name_token(record["name"], position),
                _name_token(provider["name"], position),
            ),
            0,
            2,
        )

    return {
        "name_edits": bucketize(
            F.levenshtein(record["name"], provider["name"]), 0, 1, 2, 4
        ),
        "first_word_edits": bucketize_token_distance(1),
        "second_word_edits": bucketize_token_distance(2),
        "same_specialty": record["specialty"] == provider["specialty"],
        "same_city": record["city"] == provider["city"],
        "rival_band": bucketize("rivals", 1, 2, 5),
        "leads": _mismatch_count() == F.col("closest"),
    }
