"""Record linkage between the town rolls, which have no beneficiary id, and the registry.

Blocking keys pair roll entries with registrations. An initial key is one field's value, or a
typo-tolerant token of it, and every candidate in its block is scored. Oversized blocks are split
recursively by the values and tokens of each later field, so a common name cannot cause an explosion
of candidate pairs.

Candidates are scored field by field following Fellegi and Sunter (1969), with a higher weight for
agreement on a rare value. The match probability is then normalised across competing candidates.
"""

import math
from functools import reduce
from itertools import starmap
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.concurrency import run_concurrently
from almoner.functions.parsing import parse_date
from almoner.functions.text import NULL_MARKERS, clean_text, document_key, words
from almoner.operators.joins import lookup
from almoner.operators.skew import SALT_COLUMN, HotKeys, add_salt
from almoner.operators.versions import deduplicate_by_key
from almoner.plans.registry import read_current_beneficiaries
from almoner.scratch import materialize, materialize_with_metrics
from almoner.sources import open_store
from almoner.tables import TOWN_ROLLS


class FieldComparison(NamedTuple):
    """Comparison rule for a field. Weights are in bits; in SQL, the candidate is ``other``."""

    # Expected number of different people who share a value that occurs once in the registry.
    chance_holders: float
    # SQL for an array of tokens of the value, at least one of which survives any single typo.
    parts: str
    alike: str
    if_alike: float | str
    if_different: float
    if_unknown: str = "0"


def _similar_names(one: str, other: str) -> str:
    return f"""levenshtein(array_join({one}, ''), array_join({other}, ''), 3) >= 0
               OR size(array_intersect({one}, {other}))
                  >= greatest(2, least(size({one}), size({other})))"""


_SIMILAR_NAME = _similar_names("name_words", "other.name_words")
_SAME_YEAR = (
    "CASE birth_year = other.birth_year WHEN true THEN 5 WHEN false THEN -4 ELSE 0 END"
)

FIELDS = {
    "document": FieldComparison(
        0.05,
        # The number with each of its first twenty digits deleted in turn, plus the full number.
        "transform(sequence(1, 21), n -> overlay(document, '', n, 1))",
        "levenshtein(document, other.document, 2) >= 0",
        if_alike="if(levenshtein(document, other.document, 1) >= 0, 8, 1)",
        if_different=-6,
    ),
    "name": FieldComparison(0.25, "name_words", _SIMILAR_NAME, 10, -6),
    "born": FieldComparison(
        1,
        "array(string(birth_year), right(string(born), 5))",
        "levenshtein(string(born), string(other.born), 1) >= 0",
        if_alike=1,
        if_different=-5,
        if_unknown=_SAME_YEAR,
    ),
    # People move, so a different place is only weak evidence against a match.
    "place": FieldComparison(
        1, "array()", "levenshtein(place, other.place, 2) >= 0", 3, -2
    ),
}
# Two registrations are competing candidates, rather than duplicates, if their fields conflict.
_NAMES_COMPATIBLE = f"""other.name IS NULL OR best.name IS NULL
                 OR {_similar_names("other.name_words", "best.name_words")}"""
_IS_COMPETING_CANDIDATE = f"""CASE
    WHEN other.successor = best.profile OR best.successor = other.profile THEN false
    WHEN other.document <> best.document THEN true
    WHEN other.document = best.document THEN ({_NAMES_COMPATIBLE} OR other.born = best.born) IS NOT TRUE
    ELSE NOT ({_NAMES_COMPATIBLE}) OR (other.born <> best.born) IS TRUE END"""
# Blocks with more candidates than this are split.
MAX_BLOCK_SIZE = 8
# The m-probability: how often a field agrees exactly between two records of the same person.
AGREEMENT_RATE = 0.8
LINK_FROM, REVIEW_FROM = 0.9, 0.3
# The minimum odds at which a candidate with no competitors qualifies for review.
_MIN_REVIEW_ODDS = REVIEW_FROM / (1 - REVIEW_FROM)
_NAME = "nullif(array_join(sort_array(name_words), ' '), '') AS name"
# Aggregates per blocking key. Rows with registrations = 0 are roll entries.
_BLOCK_STATS = {
    "holders": "count_if(registrations > 0)",
    "held": "sum(registrations)",
    "first": "min(if(registrations > 0, id, NULL))",
    "is_asked": "bool_or(registrations = 0)",
}
_IS_CANDIDATE = f"registrations > 0 AND (holders <= {MAX_BLOCK_SIZE} OR id = first)"


def link_town_rolls(spark: SparkSession, source: str) -> DataFrame:
    """Return each entry's most likely beneficiary, match probability and agreeing fields.

    The ``decision`` is ``linked``, ``review`` (needs a curator) or ``new`` (no beneficiary). An
    entry that matches different people equally well goes to review. Decisions never depend on ids.
    Ties between registrations favour one that has not been merged into another.
    """
    store = open_store(spark, source)
    rolls = store.read(TOWN_ROLLS.only("document_no", "full_name", "born", "place"))
    people = read_current_beneficiaries(
        store, "document_no", "full_name", "birth_date", "address.place", "merged_into"
    ).selectExpr("*", "string(birth_date) AS born")
    return _link_records(
        _normalize_fields(deduplicate_by_key(rolls, TOWN_ROLLS.key)),
        _normalize_fields(people, F.col("merged_into")),
    )


def _link_records(entries: DataFrame, registrations: DataFrame) -> DataFrame:
    people = _deduplicate_registrations(registrations, entries.columns[1:])
    entries, (people, metrics) = run_concurrently(
        entries.sparkSession,
        lambda: materialize(entries),
        lambda: materialize_with_metrics(
            people, people="coalesce(sum(registrations), 1)"
        ),
    )
    candidates, value_frequencies = _propose(entries, people)
    pairs = entries.join(value_frequencies, "entry_id", "left").join(
        candidates, "entry_id"
    )
    profiles = people.selectExpr("profile", "struct(*) AS other")
    hot_keys = HotKeys(candidates, "profile")
    pairs = lookup(
        pairs.drop("name"), profiles, "profile", spread_by="entry_id", hot=hot_keys
    )

    # Use a uniform prior over all people in the registry.
    weight_sql = " + ".join(
        _match_weight_sql(field, metrics["people"]) for field in FIELDS
    )
    agreement_sql = ", ".join(
        f"if({field} = other.{field}, '{field}', NULL)" for field in FIELDS
    )
    odds_sql = f"pow(2, {weight_sql} - {math.log2(metrics['people'])!r}D) AS odds"
    # Most candidates score too low to be reported or to compete, so shuffle only their odds.
    is_relevant = f"odds >= {_MIN_REVIEW_ODDS / 2}"
    pairs = pairs.selectExpr("*", _NAME).selectExpr("*", odds_sql)
    scored_pairs = pairs.selectExpr(
        "entry_id",
        "odds",
        f"if({is_relevant}, other, NULL) AS other",
        f"if({is_relevant}, crowd, 1) AS crowd",
        f"if({is_relevant}, array_compact(array({agreement_sql})), NULL) AS agreed_on",
    )
    has_match = f"all_odds / (1 + all_odds) >= {REVIEW_FROM}"
    return (
        entries.join(_select_best_candidates(scored_pairs), "entry_id", "left")
        .withColumn("probability", F.expr("coalesce(best.odds / (1 + all_odds), 0D)"))
        .selectExpr(
            "entry_id",
            f"if({has_match}, best.beneficiary_id, NULL) AS beneficiary_id",
            f"""CASE WHEN probability >= {LINK_FROM} THEN 'linked'
                     WHEN {has_match} THEN 'review' ELSE 'new' END AS decision""",
            "probability",
            f"if({has_match}, best.agreed_on, array()) AS agreed_on",
        )
    )


def _deduplicate_registrations(
    registrations: DataFrame, fields: list[str]
) -> DataFrame:
    """Collapse registrations with identical `fields` into one candidate.

    The candidate is identified by ``profile``, a hash of those fields, rather than by an id.
    ``successor`` is the profile of the registration they were merged into.
    """
    profile_hash = F.xxhash64(F.to_json(F.struct(*fields)))
    hashed = materialize(registrations.withColumn("profile", profile_hash))
    successors = hashed.selectExpr(
        "beneficiary_id AS merged_into", "profile AS successor"
    )
    return (
        lookup(hashed, successors, "merged_into", spread_by="beneficiary_id")
        .groupBy("profile", *fields)
        .agg(
            F.expr(
                "min(struct(merged_into IS NOT NULL AS merged, beneficiary_id)) AS chosen"
            ),
            F.expr("min(successor) AS successor"),
            F.expr("count(*) AS registrations"),
        )
        .select("profile", *fields, "chosen.*", "successor", "registrations")
    )


def _select_best_candidates(scored_pairs: DataFrame) -> DataFrame:
    """Return each entry's ``best`` candidate and ``all_odds``, its odds plus its competitors'.

    A candidate counts as a competitor only if it would qualify for review on its own.
    """
    best_sql = """first_value(struct(other.*, odds, crowd, agreed_on)) OVER (
                  PARTITION BY entry_id ORDER BY odds DESC, other.merged, other.profile) AS best"""
    competitor_sql = f"""CASE WHEN odds >= {_MIN_REVIEW_ODDS} AND other.profile <> best.profile AND {_IS_COMPETING_CANDIDATE}
                     THEN coalesce(other.document, string(other.profile)) END AS rival"""
    best_odds_sql = f"best.odds * if(best.odds >= {_MIN_REVIEW_ODDS}, best.crowd, 1)"
    return (
        scored_pairs.selectExpr("*", best_sql)
        .groupBy("entry_id", F.expr(competitor_sql))
        .agg(F.expr("first(best) AS best"), F.expr("max(odds * crowd) AS odds"))
        .groupBy("entry_id")
        .agg(
            F.expr("first(best) AS best"),
            F.expr("sum(if(rival IS NULL, 0, odds)) AS rival_odds"),
        )
        .selectExpr("entry_id", "best", f"{best_odds_sql} + rival_odds AS all_odds")
    )


def _normalize_fields(rows: DataFrame, *extra_columns: Column) -> DataFrame:
    """Normalise the `FIELDS` for comparison, with null for unknown. ``name`` ignores word order."""
    name = F.regexp_replace(
        clean_text("full_name", NULL_MARKERS), r"\A([^,]*),(.*)\z", "$2 $1"
    )
    place = F.array_join(words(clean_text("place", NULL_MARKERS)), "")
    # The source uses 1900-01-01 as a sentinel for an unknown birth date.
    birth_date = clean_text("born", ("1900-01-01", "01/01/1900"))
    normalized = rows.withColumn("born", birth_date).select(
        rows.columns[0],
        document_key("document_no").alias("document"),
        words(name).alias("name_words"),
        parse_date("born").alias("born"),
        F.expr("int(regexp_substr(born, '[0-9]{4}')) AS birth_year"),
        F.nullif(place, F.lit("")).alias("place"),
        *extra_columns,
    )
    return normalized.selectExpr("*", _NAME)


def _propose(entries: DataFrame, people: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return candidate pairs, and the registry frequency of each entry's field values.

    Candidates that share more with an entry than an oversized block's key are found under a refined
    key. The rest are indistinguishable by key, so one representative is scored and weighted by the
    block size, ``crowd``.
    """
    token_exprs = [
        f"{_token_hashes_sql(index, field)} AS {field}"
        for index, field in enumerate(FIELDS)
    ]
    tokenized = entries.selectExpr(
        "entry_id AS id", "0L AS registrations", *token_exprs
    )
    tokenized = materialize(
        tokenized.union(people.selectExpr("profile", "registrations", *token_exprs))
    )
    rows = tokenized.selectExpr("*", "0L AS key", "-1 AS field")
    entry_matches = []
    hot_keys = [0]
    for depth in range(1, len(FIELDS) + 1):
        # A refined key can only be hot if its parent key was hot.
        hot_keys = (
            hot_keys
            and HotKeys(
                _refine_blocking_keys(rows.where(F.col("key").isin(hot_keys))), "key"
            ).values
        )
        matched, metrics = materialize_with_metrics(
            _match_blocking_keys(_refine_blocking_keys(rows), hot_keys),
            split="count(key)",
        )
        entry_matches.append(
            matched.where("registrations = 0").withColumnRenamed("id", "entry_id")
        )
        if not metrics["split"]:
            break
        # Keys are shuffled without the record's tokens; rejoin those only for oversized blocks.
        oversized = matched.where("key IS NOT NULL").select(
            "id", "registrations", "key", "field"
        )
        cleared_fields = dict.fromkeys(list(FIELDS)[:depth], F.lit(None))
        rows = oversized.join(tokenized, ["id", "registrations"]).withColumns(
            cleared_fields
        )

    all_matches = reduce(DataFrame.union, entry_matches).repartition("entry_id")
    candidates = all_matches.selectExpr(
        "entry_id", "explode(offered) AS profile", "crowd"
    )
    frequency_exprs = (
        f"max(if(field = {index}, held, NULL)) AS {field}_holders"
        for index, field in enumerate(FIELDS)
    )
    return (
        materialize(
            candidates.groupBy("entry_id", "profile").agg(F.expr("min(crowd) AS crowd"))
        ),
        entry_matches[0]
        .where("held IS NOT NULL")
        .groupBy("entry_id")
        .agg(*map(F.expr, frequency_exprs)),
    )


def _refine_blocking_keys(rows: DataFrame) -> DataFrame:
    """Derive finer blocking keys by hashing each row's key with each token of each later field."""
    explode_fields_sql = f"posexplode(array({', '.join(FIELDS)})) AS (later, tokens)"
    return (
        rows.selectExpr("id", "registrations", "key", "field", explode_fields_sql)
        .where("later > field")
        .selectExpr("*", "posexplode(tokens) AS (piece, token)")
        .where("token IS NOT NULL")
        .selectExpr(
            "id",
            "registrations",
            "xxhash64(key, token) key",
            "later field",
            "piece = 0 is_whole",
        )
    )


def _match_blocking_keys(rows: DataFrame, hot: list[int]) -> DataFrame:
    """Match entries to registrations on shared blocking keys, in one shuffle.

    Entry rows get their candidate profiles in ``offered``. ``key`` is non-null only if the block
    needs further splitting, and registration rows are dropped otherwise. The `hot` keys are
    pre-aggregated so that their rows can be salted across all tasks.
    """
    if hot:
        hot_key_stats = _count_hot_keys(rows.where(F.col("key").isin(hot)))
        rows, _ = add_salt(rows, hot_key_stats, "key", hot, spread_by="id")
        rows = rows.repartition("key", SALT_COLUMN).join(
            F.broadcast(hot_key_stats), "key", "left"
        )

    def block_aggregate_sql(name: str, aggregate: str) -> str:
        if hot:
            return f"coalesce(hot.{name}, {aggregate} OVER (PARTITION BY key, {SALT_COLUMN})) AS {name}"
        return f"{aggregate} OVER (PARTITION BY key) AS {name}"

    needs_split = f"holders > {MAX_BLOCK_SIZE} AND field < {len(FIELDS) - 1}"
    return (
        rows.selectExpr("*", *starmap(block_aggregate_sql, _BLOCK_STATS.items()))
        .where("is_asked AND holders > 0")
        .selectExpr(
            "*",
            block_aggregate_sql(
                "offered", f"collect_list(if({_IS_CANDIDATE}, id, NULL))"
            ),
        )
        .where(f"registrations = 0 OR {needs_split}")
        .selectExpr(
            "id",
            "registrations",
            "field",
            f"if({needs_split}, key, NULL) AS key",
            "if(registrations = 0, offered, NULL) AS offered",
            f"if(registrations = 0 AND holders > {MAX_BLOCK_SIZE}, holders, 1) AS crowd",
            "if(registrations = 0 AND is_whole, held, NULL) AS held",
        )
    )


def _count_hot_keys(rows: DataFrame) -> DataFrame:
    """Return one row per hot key, with its `_BLOCK_STATS` and candidate profiles in ``hot``."""
    aggregates = (
        F.expr(f"{aggregate} AS {name}") for name, aggregate in _BLOCK_STATS.items()
    )
    block_stats = F.broadcast(materialize(rows.groupBy("key").agg(*aggregates)))
    candidates = rows.join(block_stats, "key").where(_IS_CANDIDATE)
    candidates = candidates.groupBy("key").agg(F.expr("collect_list(id) AS offered"))
    hot_struct_sql = f"struct({', '.join(_BLOCK_STATS)}, offered) AS hot"
    return materialize(
        candidates.join(block_stats, "key").selectExpr("key", hot_struct_sql)
    )


def _token_hashes_sql(number: int, field: str) -> str:
    """Build SQL that hashes a field's full value, then each of its tokens. Nulls stay null."""
    parts_sql = f"array_distinct(coalesce({FIELDS[field].parts}, array()))"
    hash_sql = f"xxhash64({number}, n = 0, piece)"
    tokens_sql = f"concat(array(string({field})), {parts_sql})"
    return f"transform({tokens_sql}, (piece, n) -> if(piece IS NULL, NULL, {hash_sql}))"


def _match_weight_sql(field: str, people: int) -> str:
    """Build SQL for a field's match weight, in bits."""
    rule = FIELDS[field]
    u_probability = f"({field}_holders - 1 + {rule.chance_holders}D) / {people}"
    return f"""CASE WHEN {field} IS NULL OR other.{field} IS NULL THEN {rule.if_unknown}
                    WHEN {field} = other.{field} THEN log2({AGREEMENT_RATE} / ({u_probability}))
                    WHEN {rule.alike} THEN {rule.if_alike} ELSE {rule.if_different} END"""
