"""Probabilistic record linkage on name, date of birth, phone and address.

A pair of registrations has an agreement level for each field; the five levels form its *agreement pattern*.
Pairs where both have an SSN serve as labelled data for estimating each pattern's match probability, which is
then applied to all registrations.

Training never enumerates pairs. A group of n registrations that agree on some fields represents n(n-1)/2 pairs,
so grouped counts give the exact number of pairs with each pattern, over the whole population.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import product
from math import prod
from operator import ge

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardledger.identity.registrations import get_latest_registrations
from wardledger.operators.frames import create_small_df, union_all
from wardledger.operators.skew import (
    lookup_join,
    get_shuffle_partitions,
    drop_unique_keys,
)
from wardledger.storage.scratch import materialize

# Each field's agreement levels from weakest to strongest; a level implies those before it.
# A name's outline is its consonant set, which tolerates transposed or doubled letters and wrong vowels.
COMPARISON_LEVELS = (
    ("first_name_outline", "first_name"),
    ("last_name_outline", "last_name"),
    ("birth_day",),
    ("phone",),
    ("address",),
)
COMPARISON_COLUMNS = [column for levels in COMPARISON_LEVELS for column in levels]

# Per field, the number of levels on which a pair agrees.
AgreementPattern = tuple[int, ...]
PatternCounts = Mapping[AgreementPattern, int]
AGREEMENT_PATTERNS: list[AgreementPattern] = list(
    product(*[range(len(levels) + 1) for levels in COMPARISON_LEVELS])
)

MODEL_SCHEMA = "pattern int, agreeing_fields string, labelled_pairs double, same_person_pairs double, match_probability double"


def prepare_linkage_records(patients: DataFrame) -> DataFrame:
    """Return each registration's key, SSN and a `compared` array of its COMPARISON_COLUMNS values."""
    consonant_keys = {
        f"{name}_outline": _outline(F.col(name)) for name in ("first_name", "last_name")
    }
    comparison_values = F.array(
        *[F.col(name).cast("string") for name in COMPARISON_COLUMNS]
    ).alias("compared")
    return materialize(
        get_latest_registrations(patients)
        .withColumns(consonant_keys)
        .select("patient_key", "ssn", comparison_values)
    )


def fit_linkage_model(records: DataFrame) -> DataFrame:
    """Estimate the match probability of each agreement pattern, using SSNs as labels."""
    with_ssn = records.where(F.isnotnull("ssn"))
    labelled_counts = _count_pairs_by_pattern(with_ssn)
    match_counts = _count_pairs_by_pattern(
        materialize(drop_unique_keys(with_ssn, ["ssn"])), "ssn"
    )
    return build_model_df(
        records.sparkSession,
        estimate_match_probabilities(labelled_counts, match_counts),
        labelled_counts,
        match_counts,
    )


def build_model_df(
    spark: SparkSession,
    estimates: Mapping[AgreementPattern, float],
    labelled_counts: PatternCounts,
    match_counts: PatternCounts,
) -> DataFrame:
    """Build the model DataFrame, one row per pattern, after enforcing monotonicity on `estimates`."""
    probabilities = enforce_monotonicity(estimates, labelled_counts)
    rows = [
        (
            pattern_id,
            ",".join(_strictest_match_columns(p)),
            float(labelled_counts[p]),
            float(match_counts[p]),
            probabilities[p],
        )
        for pattern_id, p in enumerate(AGREEMENT_PATTERNS)
    ]
    return create_small_df(spark, rows, MODEL_SCHEMA)


def predict_links(
    records: DataFrame, model: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Return links between registrations whose `match_probability` is at least `threshold`.

    Registrations are blocked on each pattern that meets the threshold and linked to the smallest key in their
    block, so the number of links is linear in the block size. Each link agrees at least as strongly as the
    blocking pattern, and the model is monotonic in agreement. So for any t >= `threshold`, two registrations
    that score t are connected by links scoring at least t. `found_by_rules` indicates whether a shared SSN, or
    a shared phone and date of birth, would also have produced the link.
    """
    likely_patterns = model.where(F.col("match_probability") >= threshold)
    block_members = _compute_blocking_keys(
        records, [AGREEMENT_PATTERNS[row.pattern] for row in likely_patterns.collect()]
    )
    block_members = materialize(
        block_members.select("pattern", "signature", "patient_key")
    )
    representatives = (
        block_members.groupBy("signature", "pattern")
        .agg(F.min("patient_key").alias("linked_key"), F.count("*").alias("members"))
        .where(F.col("members") > 1)
    )
    links = materialize(
        lookup_join(
            block_members,
            representatives,
            ["signature", "pattern"],
            facts_are_stored=True,
        )
        .where(F.col("patient_key") != F.col("linked_key"))
        .select("patient_key", "linked_key")
        .distinct()
    )
    linked_records = records.toDF("linked_key", "linked_ssn", "linked_compared")
    column_matches = {
        name: F.col("compared")[i] == F.col("linked_compared")[i]
        for i, name in enumerate(COMPARISON_COLUMNS)
    }
    strictest_matches = [
        F.coalesce(*[F.when(column_matches[name], name) for name in reversed(levels)])
        for levels in COMPARISON_LEVELS
    ]
    is_rule_match = (F.col("ssn") == F.col("linked_ssn")) | (
        column_matches["phone"] & column_matches["birth_day"]
    )
    # The model has one row per pattern, so it is small enough to broadcast.
    return (
        lookup_join(links, linked_records, ["linked_key"], facts_are_stored=True)
        .join(records, "patient_key")
        .withColumn("agreeing_fields", F.concat_ws(",", *strictest_matches))
        .join(F.broadcast(likely_patterns), "agreeing_fields")
        .select(
            "patient_key",
            "linked_key",
            "agreeing_fields",
            "match_probability",
            F.coalesce(is_rule_match, F.lit(False)).alias("found_by_rules"),
        )
    )


def enforce_monotonicity(
    probabilities: Mapping[AgreementPattern, float], pair_counts: PatternCounts
) -> dict[AgreementPattern, float]:
    """Pool patterns, largest violation first, until none scores higher than a pattern with stronger agreement.

    Each pool takes the mean of its patterns weighted by pair count, so common patterns outweigh rare ones.
    """
    adjusted, pools = dict(probabilities), {
        pattern: {pattern} for pattern in AGREEMENT_PATTERNS
    }
    constraints = [
        (weak, strong)
        for weak, strong in product(AGREEMENT_PATTERNS, repeat=2)
        if all(map(ge, strong, weak))
    ]
    while True:
        weak, strong = max(
            constraints, key=lambda pair: adjusted[pair[0]] - adjusted[pair[1]]
        )
        if adjusted[weak] <= adjusted[strong]:
            return adjusted
        pool = pools[weak] | pools[strong]
        mean = sum(probabilities[p] * (pair_counts[p] + 1) for p in pool) / sum(
            pair_counts[p] + 1 for p in pool
        )
        adjusted, pools = adjusted | dict.fromkeys(pool, mean), pools | dict.fromkeys(
            pool, pool
        )


def exact_pattern_counts(
    cumulative_counts: PatternCounts,
) -> dict[AgreementPattern, int]:
    """Convert cumulative counts (pairs that agree at least as strongly as each pattern) to exact counts."""
    counts = {
        pattern: cumulative_counts.get(pattern, 0) for pattern in AGREEMENT_PATTERNS
    }
    for field in range(len(COMPARISON_LEVELS)):
        counts = {
            pattern: count
            - counts.get(
                (*pattern[:field], pattern[field] + 1, *pattern[field + 1 :]), 0
            )
            for pattern, count in counts.items()
        }
    return counts


def estimate_match_probabilities(
    labelled_counts: PatternCounts, match_counts: PatternCounts
) -> dict[AgreementPattern, float]:
    """Return each pattern's observed match rate, smoothed for patterns with few pairs.

    Smoothing adds one pseudo-observation equal to the Fellegi-Sunter (1969) estimate, which assumes independent
    fields. Observed pairs quickly outweigh this prior and capture correlations between fields, such as
    relatives sharing a phone, an address and a last name.
    """
    non_match_counts = {
        pattern: labelled_counts[pattern] - match_counts[pattern]
        for pattern in AGREEMENT_PATTERNS
    }

    def compute_expected_count(
        pattern: AgreementPattern, counts: PatternCounts
    ) -> float:
        total_pairs = sum(counts.values())
        marginal_counts = [
            sum(n for p, n in counts.items() if p[field] == level)
            for field, level in enumerate(pattern)
        ]
        return total_pairs * prod(
            (count + 0.5) / (total_pairs + 1) for count in marginal_counts
        )

    def estimate_probability(pattern: AgreementPattern) -> float:
        matches = compute_expected_count(pattern, match_counts)
        non_matches = compute_expected_count(pattern, non_match_counts)
        prior = matches / (matches + non_matches) if matches and non_matches else 0.0
        return (match_counts[pattern] + prior) / (labelled_counts[pattern] + 1)

    return {pattern: estimate_probability(pattern) for pattern in AGREEMENT_PATTERNS}


def _outline(name: Column) -> Column:
    consonants = F.regexp_extract_all(name, F.lit(r"[\p{L}&&[^aeiou]]"), 0)
    return F.when(
        F.size(consonants) > 0,
        F.array_join(F.sort_array(F.array_distinct(consonants)), ""),
    ).otherwise(name)


def _count_pairs_by_pattern(
    records: DataFrame, *extra_keys: str
) -> dict[AgreementPattern, int]:
    """Count the pairs with each agreement pattern that also match on the `extra_keys` columns.

    Three quarters of the patterns require a matching address or phone, so they are counted only over records
    that share that value with another record.
    """
    blocking_key_dfs, remaining_patterns = [], set(AGREEMENT_PATTERNS)
    for field in ("address", "phone"):
        field_patterns = {
            pattern
            for pattern in remaining_patterns
            if field in _strictest_match_columns(pattern)
        }
        with_field = records.withColumn(
            field, F.col("compared")[COMPARISON_COLUMNS.index(field)]
        ).where(F.isnotnull(field))
        blocking_key_dfs.append(
            _compute_blocking_keys(
                drop_unique_keys(with_field, [field]).drop(field), field_patterns
            )
        )
        remaining_patterns -= field_patterns
    block_size = F.col("count").cast("decimal(19,0)")
    ordered_pair_counts = (
        union_all(
            [*blocking_key_dfs, _compute_blocking_keys(records, remaining_patterns)]
        )
        .groupBy("pattern", "signature", *extra_keys)
        .count()
        .where(block_size > 1)
        .groupBy("pattern")
        .agg(F.sum(block_size * (block_size - 1)))
    )
    return exact_pattern_counts(
        {
            AGREEMENT_PATTERNS[pattern_id]: int(count) // 2
            for pattern_id, count in ordered_pair_counts.collect()
        }
    )


def _strictest_match_columns(pattern: AgreementPattern) -> list[str]:
    return [
        levels[level - 1]
        for levels, level in zip(COMPARISON_LEVELS, pattern, strict=True)
        if level
    ]


def _compute_blocking_keys(
    records: DataFrame, patterns: Iterable[AgreementPattern]
) -> DataFrame:
    """Hash each registration's values into one blocking key per pattern, skipping patterns with a null value."""
    selected_patterns = set(patterns)
    # Bit i of a mask corresponds to COMPARISON_COLUMNS[i].
    masks = [
        (
            sum(
                1 << COMPARISON_COLUMNS.index(name)
                for name in _strictest_match_columns(p)
            )
            if p in selected_patterns
            else None
        )
        for p in AGREEMENT_PATTERNS
    ]
    values = [F.col("compared")[i] for i in range(len(COMPARISON_COLUMNS))]
    null_mask = sum(
        value.isNull().cast("int") * (1 << i) for i, value in enumerate(values)
    )
    key_values = [
        F.when(F.getbit("mask", F.lit(i)) == 1, value) for i, value in enumerate(values)
    ]
    return (
        records.repartition(get_shuffle_partitions(records.sparkSession), "patient_key")
        .select(
            "*", F.posexplode(F.lit(masks).cast("array<int>")).alias("pattern", "mask")
        )
        .where(F.col("mask").bitwiseAND(null_mask) == 0)
        .withColumn("signature", F.xxhash64(*key_values))
    )
