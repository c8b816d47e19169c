"""Hot key detection and skew-tolerant joins."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.session import get_shuffle_partitions
from footfall.workspace import materialize

HOT_ROWS_SETTING = "spark.footfall.hotKeyRows"
DEFAULT_HOT_ROWS = 10_000
MAX_HOT_KEYS = 10_000
TILE_SIZE = 512
SIEVE_WORDS = 1 << 20


def is_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate matching keys with more than `spark.footfall.hotKeyRows` rows.

    Operators split hot keys across tasks and process other keys whole; the result is the same
    either way. Only the hashes of the `MAX_HOT_KEYS` most frequent keys are collected, so an
    unsplit key accounts for at most 1 / `MAX_HOT_KEYS` of a large table.
    """
    if not keys:
        return F.lit(True)
    hot_hashes = _collect_hot_key_hashes(df, keys)
    return F.xxhash64(*keys).isin(hot_hashes) if hot_hashes else F.lit(False)


def split_hot_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split `df` into regular-key and hot-key rows, materializing the latter for cheap reuse."""
    if not keys:
        return df.limit(0), materialize(df)
    hot_hashes = _collect_hot_key_hashes(df, keys)
    if not hot_hashes:
        return df, df.limit(0)
    is_hot = F.xxhash64(*keys).isin(hot_hashes)
    return df.filter(~is_hot), materialize(df.filter(is_hot))


def _collect_hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    threshold = int(df.sparkSession.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))
    hot_keys = (
        df.groupBy(F.xxhash64(*keys).alias("fingerprint"))
        .count()
        .filter(F.col("count") > threshold)
    )
    return [
        row["fingerprint"]
        for row in hot_keys.orderBy(F.desc("count")).limit(MAX_HOT_KEYS).collect()
    ]


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed `df` to a per-key `lookup_df` using null-safe equality.

    Adaptive query execution (AQE) only splits a skewed join that shares no partitioning with an
    upstream or downstream aggregate. A null-safe join partitions on its own expressions, so it
    always qualifies. No broadcast hint is set: Spark broadcasts `lookup_df` only if it is small.
    """
    key_aliases = {key: f"_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def build_bitmap_filter(
    keys_df: DataFrame, key: str
) -> Callable[[DataFrame], DataFrame]:
    """Build a shuffle-free join pre-filter that keeps all rows whose `key` is in `keys_df`, plus false positives.

    Each key sets one bit in a broadcast bitmap of at most `SIEVE_WORDS` words.
    """
    word_index = F.pmod(F.xxhash64(key), F.lit(SIEVE_WORDS))
    bit_mask = F.expr(f"shiftleft(1L, pmod(hash(`{key}`), 64))")
    bitmap = F.broadcast(
        materialize(
            keys_df.groupBy(word_index.alias("_word")).agg(
                F.bit_or(bit_mask).alias("_bits")
            )
        )
    )
    is_set = (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(bit_mask) != 0)
    return lambda df: df.join(bitmap, is_set, "left_semi")


def tile_count(row_count: Column | str, tile_size: int = TILE_SIZE) -> Column:
    """Return the number of salt buckets for a key with `row_count` rows."""
    return F.ceil(F.try_divide(row_count, F.lit(tile_size))).cast("int")


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_id: str,
    right_id: str,
    tile_cols: Sequence[str] = ("tiles", "tiles"),
) -> DataFrame:
    """Run a salted many-to-many join on `key`. Both sides need `tile_cols`: the key's left and right `tile_count`.

    Each side is hashed by its id into that many salt buckets, and each pair of buckets (a tile) is
    joined separately. This bounds the work per salted key, however skewed the original key is.
    """
    salt_cols = ["_left_stripe", "_right_stripe"]

    def add_salt(df: DataFrame, id_col: str, side: int) -> DataFrame:
        own_salt = F.pmod(F.hash(id_col), F.col(tile_cols[side])).alias(salt_cols[side])
        other_salts = F.explode(
            F.sequence(F.lit(0), F.col(tile_cols[1 - side]) - 1)
        ).alias(salt_cols[1 - side])
        replicated = df.select("*", own_salt, other_salts).drop(*tile_cols)
        # An explicit partition count stops AQE from coalescing inputs whose join output is much larger.
        return replicated.repartition(
            get_shuffle_partitions(df.sparkSession), key, *salt_cols
        )

    return (
        add_salt(left, left_id, 0)
        .join(add_salt(right, right_id, 1), [key, *salt_cols])
        .drop(*salt_cols)
    )


def adaptive_tiled_join(
    left: DataFrame, right: DataFrame, key: str, left_id: str, right_id: str
) -> DataFrame:
    """Run a `tiled_join` with tile counts computed per key and side, for inputs of very different sizes.

    A row is replicated once per salt bucket on the other side, and dropped if its key has no match there.
    """
    tile_cols = ["_left_tiles", "_right_tiles"]
    tagged_keys = left.select(key, F.lit(0).alias("side")).union(
        right.select(key, F.lit(1))
    )
    count_exprs = (
        tile_count(F.count_if(F.col("side") == side)).alias(name)
        for side, name in enumerate(tile_cols)
    )
    tile_counts = materialize(
        tagged_keys.groupBy(key).agg(*count_exprs).filter(F.least(*tile_cols) > 0)
    )
    return tiled_join(
        lookup(left, tile_counts, [key]),
        lookup(right, tile_counts, [key]),
        key,
        left_id,
        right_id,
        tile_cols,
    )
