"""Join and union helpers that keep partitions balanced under data skew."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from martflow.session import checkpoint

# Broadcast thresholds for tables of keys, names or numbers: maximum rows and total text size.
BROADCAST_ROWS = 250_000
BROADCAST_TEXT_BYTES = 32 << 20

# A key is considered hot at about 100,000 rows, which is 100 rows in a 0.1% sample.
HOT_KEY_ROWS = 100_000
_HOT_KEY_SAMPLE_HITS = 100
_MAX_HOT_KEYS = 1_000

# Target number of rows per key and salt bucket on each side of a many-to-many join.
BLOCK_ROWS = 1_000

# Up to this many keys are pushed down as an IN list; larger sets use a min/max range predicate.
_MAX_IN_LIST_KEYS = 1_000

# Bloom filter sizing: one block of four 64-bit words for every few keys, capped at 32 MB of words.
_KEYS_PER_BLOCK = 16
_SIEVE_BLOCKS = 1 << 20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    if len(dfs) < 2:
        return dfs[0]
    # Build a balanced tree: each union re-analyses the plan, so a long chain takes quadratic time.
    left = dfs[: len(dfs) // 2]
    right = dfs[len(dfs) // 2 :]
    return union_all(left).unionByName(union_all(right), allowMissingColumns=True)


def is_small(df: DataFrame) -> bool:
    """Return whether a materialized ``df`` is within the broadcast row and text size limits."""
    text_cols = [
        field.name for field in df.schema if not isinstance(field.dataType, NumericType)
    ]
    size_aggs = (
        F.sum(F.octet_length(F.col(name).cast("string"))) for name in text_cols
    )
    ((row_count, *byte_sizes),) = df.agg(F.count("*"), *size_aggs).collect()
    return (
        row_count <= BROADCAST_ROWS
        and sum(filter(None, byte_sizes)) <= BROADCAST_TEXT_BYTES
    )


def broadcast_if_small(df: DataFrame, otherwise: str | None = None) -> DataFrame:
    """Measure a materialized ``df`` and add a broadcast hint if it is within the size limits.

    Larger DataFrames get the join hint ``otherwise``; if it is unset, Spark picks the strategy.
    """
    strategy = "broadcast" if is_small(df) else otherwise
    return df.hint(strategy) if strategy else df


class BloomKeyFilter:
    """A Bloom filter over materialized ``keys`` that drops unmatched rows before a shuffle.

    Matching is null-safe and has no false negatives. The exact join that follows removes the few
    false positives. The filter's size is capped; beyond the cap, the false positive rate rises.
    """

    def __init__(self, keys: DataFrame):
        self._types = keys.dtypes
        hash_sql = f"xxhash64({', '.join(keys.columns)})"
        num_blocks = min(keys.count() // _KEYS_PER_BLOCK + 1, _SIEVE_BLOCKS)
        self._block = F.expr(f"pmod({hash_sql}, {num_blocks})")
        self._bits = {
            f"_word_{shift}": f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (40, 46, 52, 58)
        }
        word_aggs = (
            F.expr(f"bit_or({bit}) AS {word}") for word, bit in self._bits.items()
        )
        self._blocks = F.broadcast(
            keys.groupBy(self._block.alias("_block")).agg(*word_aggs)
        )

    def passed(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key may be in the filter."""
        return self._join(df, "left_semi")

    def refused(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is definitely not in the filter."""
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        if mismatched := [
            key for key, dtype in self._types if (key, dtype) not in df.dtypes
        ]:
            raise TypeError(
                f"the rows and the sieve have different types in {mismatched}"
            )
        has_bits = F.expr(
            " AND ".join(f"({w} & {bit}) != 0" for w, bit in self._bits.items())
        )
        return df.join(self._blocks, (self._block == F.col("_block")) & has_bits, how)


def build_key_filter(keys_df: DataFrame, key: str) -> Column:
    """Build a pushdown predicate that matches at least every value of ``key`` in ``keys_df``."""
    column = F.col(key)
    values = [row[0] for row in keys_df.select(key).take(_MAX_IN_LIST_KEYS + 1)]
    if len(values) > _MAX_IN_LIST_KEYS:
        return (
            column.between(*keys_df.agg(F.min(key), F.max(key)).first())
            | column.isNull()
        )
    in_list = column.isin([value for value in values if value is not None])
    return in_list | column.isNull() if None in values else in_list


def semi_join_on_keys(keys_df: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that semi-joins to a materialized ``keys_df``, with predicate pushdown."""
    predicate = build_key_filter(keys_df, key)
    keys = broadcast_if_small(keys_df.select(key))
    return lambda df: skew_join(df.filter(predicate), keys, key, "left_semi")


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Build an inner or left equi-join whose skewed partitions adaptive query execution can split.

    Spark splits a skewed partition only if both sides come directly from the join's own shuffle and
    no downstream operator relies on the join's partitioning. Aggregating by the join keys just
    before or after the join silently disables that optimization. Also joining on the hash of the
    keys gives the join its own partitioning. A small side is still broadcast based on its size.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if mismatched := [key for key in keys if left_types[key] != right_types[key]]:
        raise TypeError(
            f"the two sides have different types, and so different hashes, in {mismatched}"
        )
    right_keys = [f"_right_{key}" for key in keys]
    eq_op = "<=>" if null_safe else "="
    conditions = [f"xxhash64({', '.join(keys)}) = xxhash64({', '.join(right_keys)})"]
    conditions += [
        f"{key} {eq_op} {right_key}" for key, right_key in zip(keys, right_keys)
    ]
    renamed_right = right.withColumnsRenamed(dict(zip(keys, right_keys)))
    return left.join(renamed_right, F.expr(" AND ".join(conditions)), how).drop(
        *right_keys
    )


def fan_out_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join of materialized DataFrames, salting skewed keys.

    Spark splits partitions by input size rather than output size, so one task would produce all
    matches for a key with many rows on both sides. Instead, each side's rows for that key are
    hashed into salt buckets, and every pair of buckets gets its own join key.
    """
    keys = list(keys)
    tagged_keys = union_all(
        [left.selectExpr(*keys, "1 AS _left"), right.selectExpr(*keys, "1 AS _right")]
    )
    aggs = [
        F.expr(f"ceil(count({s}) / {BLOCK_ROWS}) AS {s}_blocks")
        for s in ("_left", "_right")
    ]
    bucket_counts = tagged_keys.groupBy(*keys).agg(*aggs)
    skewed_keys = checkpoint(bucket_counts.filter("_left_blocks * _right_blocks > 1"))
    if skewed_keys.isEmpty():
        return skew_join(left, right, keys)
    skewed_keys = broadcast_if_small(skewed_keys)

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return skew_join(df, skewed_keys, keys, "left").selectExpr(
            *df.columns,
            f"pmod(xxhash64({', '.join(df.columns)}), coalesce({side}_blocks, 1)) AS {side}",
            f"explode(sequence(0L, coalesce({other_side}_blocks, 1) - 1)) AS {other_side}",
        )

    # Force a sort-merge join; a broadcast would leave the other side's buckets in the same task.
    left = add_salt(left, "_left", "_right")
    right = add_salt(right, "_right", "_left")
    return left.join(right.hint("merge"), [*keys, "_left", "_right"]).drop(
        "_left", "_right"
    )


def find_hot_keys(df: DataFrame, key: str, min_rows: int = HOT_KEY_ROWS) -> list:
    """Sample ``df`` for the top ``key`` values, null included, with about ``min_rows`` or more rows."""
    sample = df.select(key).sample(min(1.0, _HOT_KEY_SAMPLE_HITS / min_rows), seed=1)
    frequent = (
        sample.groupBy(key)
        .count()
        .filter(F.col("count") >= min(min_rows, _HOT_KEY_SAMPLE_HITS))
    )
    return [row[0] for row in frequent.orderBy(F.desc("count")).take(_MAX_HOT_KEYS)]


def join_totals(
    df: DataFrame, totals: DataFrame, key: str, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Left-join a scanned table to ``totals``, which has just been aggregated to one row per key.

    The join reuses the aggregation's shuffle, whereas ``skew_join`` would reshuffle the totals.
    Hot keys are detected by scanning the key column. Their rows skip the shuffle through a
    broadcast join with their totals. With 1,000 or more hot keys, this falls back to ``skew_join``.
    All strategies return the same result.
    """
    hot_keys = find_hot_keys(df, key, hot_key_rows)
    # Spark estimates size from the compressed source and would often broadcast all the totals.
    hinted_totals = totals.hint("merge")
    if not hot_keys:
        return df.join(hinted_totals, key, "left")
    if len(hot_keys) == _MAX_HOT_KEYS:
        return skew_join(
            df.select(key, *df.drop(key).columns), hinted_totals, key, "left"
        )
    in_hot_keys = F.col(key).isin([value for value in hot_keys if value is not None])
    is_hot = F.col(key).isNull() | in_hot_keys
    return (
        df.filter(~is_hot)
        .join(hinted_totals, key, "left")
        .unionByName(
            df.filter(is_hot).join(F.broadcast(totals.filter(in_hot_keys)), key, "left")
        )
    )
