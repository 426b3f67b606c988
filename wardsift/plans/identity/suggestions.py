"""Suggest likely duplicate patient ids by fuzzy matching on names and birth dates.

Two records match if at least one of last name, first name and birth date is equal, and each
remaining field is equal, differs by one typo or is missing (at most one field may be missing).
A typo is a substituted, deleted, inserted or moved character. Records also match if their first and
last names, or their birth day and month, are swapped. Name comparison ignores case, accents, spaces
and punctuation.

Blocking avoids pairwise comparison. Two strings are within one typo if deleting at most one
character from each makes them equal. Records are therefore blocked on their exact-match fields, and
each block is subdivided by the hashes of their deletion variants. Each member of a resulting group
is paired with its smallest id, which keeps the group connected with one suggestion per member.

Every match has an equal field, so a record is shuffled only once for each of its three fields.
The receiving task applies all match rules and returns both spellings of each pair.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations, permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsift.functions.names import normalize_name
from wardsift.model.source import DIM_PATIENT, INTAKE_RECORDS
from wardsift.operators.joins import join_many_to_one
from wardsift.plans.identity.duplicates import known_birth_date, shared_values
from wardsift.plans.identity.forms import (
    TEXT_COLUMNS,
    MatchRule,
    find_fuzzy_pairs,
    with_partners,
)
from wardsift.runtime.scratch import MaterializedFrame, materialize
from wardsift.runtime.session import shuffle_partitions
from wardsift.sources.warehouse import Warehouse

_IDENTITY_FIELDS = ["last_name", "first_name", "birth_date"]
_RECORD_KEY = ["patient_id", "spelling"]
_OUTPUT_COLUMNS = ["patient_id", *_IDENTITY_FIELDS]

# The string column used to fuzzy match each field.
_TEXT_COLUMN_BY_FIELD = {
    "last_name": "last_name",
    "first_name": "first_name",
    "birth_date": "birth_text",
}

# Two independent hashes of the values shared by a block's records.
_BLOCKING_KEY = ["block", "check"]

# Maximum characters per block. Larger blocks are split before a task loads them into memory.
_MOST_CHARACTERS = 4_000_000

# Target bucket size, measured in input records before they are exploded into blocks.
_RECORDS_PER_BUCKET = 2_000

# The edit distance assigned to a missing field when computing similarity.
_MISSING_VALUE_EDIT_COST = 4


def _build_match_rule(
    fuzzy_fields: tuple[str, ...], missing_field: str | None = None
) -> MatchRule:
    """Build a rule allowing one typo per fuzzy field and one record without `missing_field`.

    When a field is missing, only an id that never had it can be the group leader. This prevents
    the rule from matching two patients who both have the field.
    """
    exact_fields = tuple(
        name for name in _IDENTITY_FIELDS if name not in (*fuzzy_fields, missing_field)
    )
    text_columns = tuple(_TEXT_COLUMN_BY_FIELD[name] for name in fuzzy_fields)
    return MatchRule(
        exact_fields,
        text_columns,
        f"never_had_{missing_field}" if missing_field else None,
    )


_MATCH_RULES = [
    MatchRule(("last_name", "first_name", "unordered_date")),
    MatchRule(("birth_date", "unordered_names")),
    *(
        _build_match_rule(fields)
        for count in (1, 2)
        for fields in combinations(_IDENTITY_FIELDS, count)
    ),
    *(_build_match_rule((), missing) for missing in _IDENTITY_FIELDS),
    *(
        _build_match_rule((field,), missing)
        for field, missing in permutations(_IDENTITY_FIELDS, 2)
    ),
]


def read_all_identities(source: Warehouse) -> DataFrame:
    """Read names and birth dates from both the ward and the front-desk intake records."""
    patients, intake_records = (
        source.read(table) for table in (DIM_PATIENT, INTAKE_RECORDS)
    )
    return patients.select("patient_id", *_IDENTITY_FIELDS).union(
        intake_records.select("patient_id", *_IDENTITY_FIELDS)
    )


def likely_duplicates(identities: DataFrame) -> DataFrame:
    """Return one row per suggested pair of `patient_id` and the smaller `match_patient_id`.

    Each row has the type of difference (`differs_in`), a `similarity` from 0 to 1, and the two
    closest normalized spellings. All historical spellings of an id are considered, except those
    with every field missing. False positives, such as twins named Mia and Pia, are possible; the
    similarity score reflects the uncertainty.
    """
    records = _deduplicate_identities(identities)
    shared_spellings = shared_values(records.rows, ["spelling"])
    with_min_id = join_many_to_one(records.rows, shared_spellings, ["spelling"], "left")

    # Pair exact duplicates with the spelling's smallest id, which represents them in fuzzy matching.
    is_duplicate = F.col("patient_id") > F.coalesce("least_id", "patient_id")
    exact_matches = with_min_id.filter(is_duplicate).select(
        *_OUTPUT_COLUMNS, "least_id", *_IDENTITY_FIELDS
    )
    fuzzy_matches = _find_similar_records(
        with_min_id.filter(~is_duplicate).drop("least_id"), records.count
    )

    pair_key = ["patient_id", "match_patient_id"]
    pairs = fuzzy_matches.unionByName(
        exact_matches.toDF(*_OUTPUT_COLUMNS, *_match_column_names(_OUTPUT_COLUMNS))
    )
    scored_pairs = pairs.select(
        *pair_key,
        *_similarity_columns(),
        *_IDENTITY_FIELDS,
        *_match_column_names(_IDENTITY_FIELDS),
    )
    detail_columns = scored_pairs.drop(*pair_key).columns
    best_match = F.min(F.struct(-F.col("similarity"), *detail_columns)).alias("closest")
    return (
        scored_pairs.groupBy(pair_key)
        .agg(best_match)
        .select(*pair_key, *(f"closest.{name}" for name in detail_columns))
    )


def _deduplicate_identities(identities: DataFrame) -> MaterializedFrame:
    """Return each id's distinct spellings, with `never_had` listing fields null in all of them."""
    spellings = (
        identities.select("patient_id", "last_name", "first_name", known_birth_date())
        .dropna(subset="patient_id")
        .distinct()
        .withColumns(
            {name: normalize_name(F.col(name)) for name in ("last_name", "first_name")}
        )
        .distinct()
    )
    materialized = materialize(spellings, "spellings")
    missing_fields = F.array_compact(
        F.array(*(F.when(F.count(name) == 0, name) for name in _IDENTITY_FIELDS))
    )
    per_id = materialized.rows.groupBy("patient_id").agg(
        missing_fields.alias("never_had")
    )
    incomplete_patients = materialize(per_id.filter(F.size("never_had") > 0), "gaps")
    records = join_many_to_one(
        materialized.rows.dropna("all", subset=_IDENTITY_FIELDS),
        incomplete_patients,
        ["patient_id"],
        "left",
    )
    records = records.withColumn("never_had", F.coalesce("never_had", F.array()))
    spelling_hash = F.xxhash64(F.to_json(F.struct(*_IDENTITY_FIELDS, "never_had")))
    return materialize(records.withColumn("spelling", spelling_hash), "records")


def _find_similar_records(records: DataFrame, record_count: int) -> DataFrame:
    """Return the ids and fields of fuzzy-matched pairs, with the smaller id on the `match_` side."""

    def match_bucket(table: pa.Table) -> pa.Table:
        columns = [
            side[name]
            for side in find_fuzzy_pairs(table, _MATCH_RULES)
            for name in _OUTPUT_COLUMNS
        ]
        return pa.table(
            columns, [*_OUTPUT_COLUMNS, *_match_column_names(_OUTPUT_COLUMNS)]
        )

    non_null_fields = F.array_compact(
        F.array(*(F.when(F.isnotnull(name), name) for name in _IDENTITY_FIELDS))
    )
    block_hash = F.xxhash64(
        "shares",
        *(F.when(F.col("shares") == name, F.col(name)) for name in _IDENTITY_FIELDS),
    )
    per_field = records.withColumn("shares", F.explode(non_null_fields)).withColumn(
        "block", block_hash
    )
    oversized_blocks = _find_oversized_blocks(per_field, _IDENTITY_FIELDS)

    regular_rows = join_many_to_one(per_field, oversized_blocks, ["block"], "left_anti")
    # Add derived columns after repartitioning to keep the shuffle small.
    bucketed = _with_comparison_columns(
        _with_bucket(regular_rows, record_count).drop("block").repartition("bucket")
    )
    schema = (
        records.select(_OUTPUT_COLUMNS * 2)
        .toDF(*_OUTPUT_COLUMNS, *_match_column_names(_OUTPUT_COLUMNS))
        .schema.toNullable()
    )
    pairs = bucketed.groupBy("bucket").applyInArrow(match_bucket, schema)
    if not oversized_blocks.count:
        return pairs
    oversized_rows = join_many_to_one(
        per_field, oversized_blocks, ["block"], "left_semi"
    ).drop("block")
    return pairs.unionByName(
        _match_oversized_blocks(materialize(oversized_rows, "crowds"))
    )


def _with_comparison_columns(records: DataFrame) -> DataFrame:
    """Add the derived columns that the match rules reference."""
    last_name, first_name, birth_date = map(F.col, _IDENTITY_FIELDS)
    day_and_month = _order_independent_key(
        F.dayofmonth(birth_date), F.month(birth_date)
    )
    derived_columns = {
        "birth_text": _as_text("birth_date"),
        "unordered_names": _order_independent_key(last_name, first_name),
        "unordered_date": F.concat(F.year(birth_date), F.lit(" "), day_and_month),
        **{
            f"never_had_{name}": F.array_contains("never_had", name)
            for name in _IDENTITY_FIELDS
        },
    }
    return records.withColumns(derived_columns).drop("never_had")


def _with_bucket(blocked_rows: DataFrame, record_count: int) -> DataFrame:
    """Assign each block to a hash `bucket`, scaling the number of buckets with `record_count`."""
    num_buckets = max(
        shuffle_partitions(blocked_rows.sparkSession),
        record_count // _RECORDS_PER_BUCKET,
    )
    return blocked_rows.withColumn("bucket", F.pmod("block", num_buckets))


def _match_oversized_blocks(oversized: MaterializedFrame) -> DataFrame:
    """Return fuzzy-matched pairs from blocks that are too large for a single task."""
    candidates = _find_candidate_pairs(
        _explode_match_rules(_with_comparison_columns(oversized.rows)), oversized.count
    )
    sorted_pair = F.sort_array(F.array(F.struct(*_RECORD_KEY), F.col("partner")))
    pairs = candidates.select(
        *(sorted_pair[1][name].alias(name) for name in _RECORD_KEY),
        *(sorted_pair[0][name].alias(f"match_{name}") for name in _RECORD_KEY),
    )
    records = oversized.reduced(
        lambda df: df.select(*_RECORD_KEY, *_IDENTITY_FIELDS).distinct()
    )
    match_records = records.reduced(
        lambda df: df.toDF(*_match_column_names(df.columns))
    )
    with_fields = join_many_to_one(
        materialize(pairs.distinct(), "pairs").rows, records, _RECORD_KEY, "inner"
    )
    with_match_fields = join_many_to_one(
        with_fields, match_records, _match_column_names(_RECORD_KEY), "inner"
    )
    return with_match_fields.select(
        *_OUTPUT_COLUMNS, *_match_column_names(_OUTPUT_COLUMNS)
    )


def _find_candidate_pairs(blocked_rows: DataFrame, record_count: int) -> DataFrame:
    """Pair each record with a `partner` that shares its deletion variants.

    One record in each pair is the group leader. Variants are generated one fuzzy field at a time,
    and only for groups whose members differ in that field. This normally happens within the task
    that receives the block; variants are shuffled only for oversized blocks.
    """
    schema = blocked_rows.select(
        *_RECORD_KEY, F.struct(*_RECORD_KEY).alias("partner")
    ).schema.toNullable()
    pair_dfs = []
    for text_column in TEXT_COLUMNS:
        oversized_blocks = _find_oversized_blocks(blocked_rows, TEXT_COLUMNS)
        regular_rows = join_many_to_one(
            blocked_rows, oversized_blocks, ["block"], "left_anti"
        )
        bucketed = _with_bucket(regular_rows, record_count).groupBy("bucket")
        pair_dfs.append(bucketed.applyInArrow(with_partners, schema))
        if not oversized_blocks.count:
            return reduce(DataFrame.union, pair_dfs)
        oversized_rows = join_many_to_one(
            blocked_rows, oversized_blocks, ["block"], "left_semi"
        )
        blocked_rows = _explode_deletion_variants(
            _filter_ambiguous_groups(oversized_rows, text_column), text_column
        )

    leaders = materialize(_find_group_leaders(blocked_rows, F.lit(True)), "leaders")
    with_leader = join_many_to_one(blocked_rows, leaders, _BLOCKING_KEY, "inner")
    non_leaders = with_leader.filter(F.col("patient_id") != F.col("partner.patient_id"))
    return reduce(
        DataFrame.union, pair_dfs, non_leaders.select(*_RECORD_KEY, "partner")
    )


def _find_oversized_blocks(
    blocked_rows: DataFrame, text_columns: Sequence[str]
) -> MaterializedFrame:
    """Return the hash of each block that is too large for a single task."""
    char_count = F.sum(F.length(F.concat_ws("", *text_columns)) + 1).alias("characters")
    oversized_blocks = (
        blocked_rows.groupBy("block")
        .agg(char_count)
        .filter(F.col("characters") > _MOST_CHARACTERS)
    )
    return materialize(oversized_blocks.select("block"), "crowded")


def _filter_ambiguous_groups(blocked_rows: DataFrame, text: str) -> DataFrame:
    """Keep groups with multiple ids in which the `text` column varies or is entirely null."""
    is_null_or_varies = F.min(text).isNull() | (F.min(text) < F.max(text))
    materialized = materialize(blocked_rows, "grouped").rows
    hashed = materialized.withColumn(text, F.when(F.isnotnull(text), F.xxhash64(text)))
    ambiguous_keys = materialize(
        _find_group_leaders(hashed, is_null_or_varies).select(_BLOCKING_KEY),
        "contested",
    )
    return join_many_to_one(materialized, ambiguous_keys, _BLOCKING_KEY, "left_semi")


def _find_group_leaders(blocked_rows: DataFrame, condition: Column) -> DataFrame:
    """Return the smallest eligible record key of each multi-id group that meets `condition`."""
    groups = blocked_rows.groupBy(_BLOCKING_KEY).agg(
        F.min(F.when(F.col("may_lead"), F.struct(*_RECORD_KEY))).alias("partner"),
        (
            (F.min("patient_id") < F.max("patient_id"))
            & F.bool_or("may_lead")
            & condition
        ).alias("met"),
    )
    return groups.filter("met").drop("met")


def _explode_match_rules(records: DataFrame) -> DataFrame:
    """Emit one row per record and applicable rule whose first exact-match field is `shares`."""

    def build_block_struct(rule_index: int, rule: MatchRule) -> Column:
        first_text, second_text, *_ = *map(F.col, rule.open), F.lit(None), F.lit(None)
        block_struct = F.struct(
            F.xxhash64(F.lit(rule_index), *rule.agreeing).alias("block"),
            F.hash(*rule.agreeing).alias("check"),
            first_text.cast("string").alias("first_text"),
            second_text.cast("string").alias("second_text"),
            (F.col(rule.leads) if rule.leads else F.lit(True)).alias("may_lead"),
        )
        not_null_checks = map(F.isnotnull, [*rule.agreeing, *rule.open])
        return F.when(
            F.least(F.col("shares") == rule.agreeing[0], *not_null_checks), block_struct
        )

    block_structs = F.array(
        *(
            build_block_struct(rule_index, rule)
            for rule_index, rule in enumerate(_MATCH_RULES)
        )
    )
    return records.select(*_RECORD_KEY, F.inline(block_structs)).dropna(subset="block")


def _explode_deletion_variants(blocked_rows: DataFrame, name: str) -> DataFrame:
    """Subdivide blocks by the value of column `name` and each of its single-character deletions."""
    text = F.coalesce(name, F.lit(""))
    per_position = blocked_rows.withColumn(
        "dropped", F.explode(F.sequence(F.lit(1), F.length(text) + 1))
    )
    variant = F.overlay(text, F.lit(""), "dropped", 1)
    sub_block_key = {
        "block": F.xxhash64("block", variant),
        "check": F.hash("check", variant),
    }
    return (
        per_position.withColumns(sub_block_key)
        .withColumn(name, F.lit(None).cast("string"))
        .drop("dropped")
    )


def _similarity_columns() -> tuple[Column, Column]:
    """Build a pair's `differs_in` and `similarity`. A name or day/month swap counts as one edit."""
    diff_labels = []
    edit_distance = F.lit(0)
    total_length = F.lit(0)
    for name in _IDENTITY_FIELDS:
        value = _as_text(name)
        match_value = _as_text(f"match_{name}")
        diff_labels.append(
            F.when((value == match_value).isNull(), f"missing_{name}").when(
                value != match_value, name
            )
        )
        edit_distance += F.coalesce(
            F.levenshtein(value, match_value), F.lit(_MISSING_VALUE_EDIT_COST)
        )
        max_length = F.when(
            (value == match_value).isNotNull(),
            F.greatest(F.length(value), F.length(match_value)),
        )
        total_length += F.coalesce(max_length, F.lit(_MISSING_VALUE_EDIT_COST))

    last_name, first_name, birth_date = map(F.col, _IDENTITY_FIELDS)
    match_last_name, match_first_name, match_birth_date = map(
        F.col, _match_column_names(_IDENTITY_FIELDS)
    )
    diff_fields = F.concat_ws("+", *diff_labels)
    day_month_swapped = F.date_format(birth_date, "yyyyddMM") == F.date_format(
        match_birth_date, "yyyyMMdd"
    )
    names_swapped = (last_name == match_first_name) & (first_name == match_last_name)
    swap_type = F.when(
        (diff_fields == "birth_date") & day_month_swapped, "day_and_month"
    ).when((diff_fields == "last_name+first_name") & names_swapped, "name_order")
    differs_in = F.coalesce(
        swap_type, F.nullif(diff_fields, F.lit("")), F.lit("nothing")
    )
    similarity = (
        1 - F.when(swap_type.isNull(), edit_distance).otherwise(1) / total_length
    )
    return differs_in.alias("differs_in"), similarity.alias("similarity")


def _as_text(name: str) -> Column:
    return (
        F.date_format(name, "yyyyMMdd") if name.endswith("birth_date") else F.col(name)
    )


def _order_independent_key(one: Column, other: Column) -> Column:
    """Concatenate two values in sorted order, or return null if either is null."""
    key = F.concat_ws(" ", F.least(one, other), F.greatest(one, other))
    return F.when(one.isNotNull() & other.isNotNull(), key)


def _match_column_names(names: list[str]) -> list[str]:
    return [f"match_{name}" for name in names]
