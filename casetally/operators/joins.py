"""Join helpers that handle skewed keys."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    greatest,
    posexplode,
    xxhash64,
)

from casetally.operators.timeline import DEFAULT_SLICE_ROWS, SLICE_ROWS_SETTING

# A single column name, or the column names of a composite key.
JoinKey = str | Sequence[str]

# Limits the size of the broadcast in `skew_join`.
MAX_HOT_KEYS = 1_000
_SAMPLES_PER_HOT_KEY = 16


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` fits the auto-broadcast threshold, making join skew irrelevant."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def find_hot_keys(df: DataFrame, *keys: JoinKey) -> list[list[int]]:
    """For each key, return hashes of the values (including null) with more rows than a slice.

    Row counts are estimated from a random sample in a single scan. Sampling only affects how
    `skew_join` executes, never its result.
    """
    if not keys:
        return []
    slice_rows = int(
        df.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
    )
    min_samples = min(_SAMPLES_PER_HOT_KEY, slice_rows)
    hashes = posexplode(array(*(xxhash64(*_key_columns(key)) for key in keys)))
    sample = df.sample(min_samples / slice_rows, seed=0).select(
        hashes.alias("key", "hash")
    )
    counts = sample.groupBy("key", "hash").count().filter(col("count") >= min_samples)
    hot_keys = counts.orderBy(desc("count")).take(MAX_HOT_KEYS)
    return [
        [row.hash for row in hot_keys if row.key == index] for index in range(len(keys))
    ]


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    on: JoinKey,
    hot_hashes: Collection[int] | None = None,
) -> DataFrame:
    """Left-join `df` to a `lookup` with at most one row per key, joining hot keys separately.

    Rows whose key hash is in `hot_hashes` (by default from `find_hot_keys`) use a broadcast join
    to avoid a shuffle. The rest are joined on the original key columns, so a lookup already
    grouped or bucketed by them is not reshuffled. `df` is read once per branch, so it should be
    little more than a scan.
    """
    keys = _key_columns(on)
    hot_hashes = find_hot_keys(df, keys)[0] if hot_hashes is None else hot_hashes
    is_hot = xxhash64(*keys).isin(*hot_hashes)
    joined = df.filter(~is_hot).join(lookup, keys, "left")
    if hot_hashes:
        cast_keys = [col(key).try_cast(df.schema[key].dataType) for key in keys]
        hot_lookup = broadcast(lookup.filter(xxhash64(*cast_keys).isin(*hot_hashes)))
        joined = joined.unionByName(df.filter(is_hot).join(hot_lookup, keys, "left"))
    return joined.select(
        *df.columns, *(name for name in lookup.columns if name not in keys)
    )


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: JoinKey, how: str = "left"
) -> DataFrame:
    """Join a `df` that is too expensive to read twice to a `lookup` with at most one row per key.

    Spark broadcasts the lookup if its measured size allows. Otherwise both sides are shuffled,
    and adaptive query execution (AQE) splits partitions skewed by a hot or null key.

    AQE only does so when both sides come directly from a shuffle added for this join, which is
    not the case if one was just grouped or joined on the same key. Joining on copies of the keys
    forces that shuffle, because the planner does not recognise them as already partitioned.
    """
    aliases = {key: f"_their_{key}" for key in _key_columns(on)}
    conditions = [
        _copy_join_key(key) == _copy_join_key(alias) for key, alias in aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on grouping columns, treating null keys as equal."""
    aliases = {key: f"_their_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _key_columns(key: JoinKey) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _copy_join_key(key: str) -> Column:
    return greatest(key, key)
