"""Small synthetic corpora of random words for tests."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from itertools import combinations
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import create_df


def generate_text(
    seed: int,
    num_words: int,
    syllables: Sequence[str] = ("ka", "lo", "mi", "ren", "su", "ñé", "ost", "va"),
) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], *conflicting_cols: str
) -> DataFrame:
    """Create a (doc_id, text) DataFrame, with extra columns whose names collide with an operator's own columns."""
    return create_df(spark, "doc_id bigint, text string", rows).withColumns(
        {name: lit("own") for name in conflicting_cols}
    )


def brute_force_components(
    values: Mapping[int, Hashable], is_linked: Callable[..., bool]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component by comparing all pairs."""
    components = {key: {key} for key in values}
    for left, right in combinations(values, 2):
        if components[left] is not components[right] and is_linked(
            values[left], values[right]
        ):
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return {key: min(component) for key, component in components.items()}
