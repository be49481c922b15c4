"""Join utilities that handle heavily skewed keys."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    greatest,
    lit,
    map_from_entries,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from duebook.sources.scratch import materialize

# Joins each input row to its matching row in a lookup table.
JoinFunction = Callable[[DataFrame, DataFrame], DataFrame]

# Hot key detection and salting: sample fraction, maximum number of hot keys, minimum row count for
# a key to be hot, and number of salt values (maximum tasks) per hot key.
_SAMPLE_SHARE = 0.001
_MAX_HOT_KEYS = 200
HOT_ROWS = 100_000
_SALTS = 10_000

# Target number of rows per salt bucket ("tile") when joining a large group.
TILE_ROWS = 512

# Maximum row count for broadcasting a table of keys, at about 130 bytes per row.
BROADCAST_ROWS = 200_000

# Larger key sets use a Bloom filter. Each key sets a few bits in one 64-bit word, and each row holds
# a block of words. The filter is capped at `BROADCAST_ROWS` rows (about 60 MB), so it starts to
# saturate above 25 million keys. With too many keys per word, it drops too few rows to be worthwhile.
_BITS_SET_PER_KEY = 4
_BLOCK_WORDS = 32
_KEYS_PER_WORD = 4
_MAX_KEYS_PER_WORD = 32


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, which may be skewed, to a lookup `table` with unique join keys.

    Spark broadcasts the table if its measured size is small enough. Otherwise adaptive query
    execution splits the skewed partitions of `rows`, but only if both sides come directly from a
    shuffle, which is not true of a table just aggregated on the join key. Wrapping its key in an
    expression that is opaque to the planner forces a separate shuffle.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return rows.join(
        table.withColumn(join_keys[0], greatest(join_keys[0], join_keys[0])),
        join_keys,
        how,
    )


class HotKeys:
    """The hot (very frequent) values of a key column in a stored table.

    Hot keys are detected by sampling that column. The sample only determines which keys are salted;
    it does not affect the join result.
    """

    def __init__(self, source: DataFrame, key: str):
        counts = source.select(key).sample(_SAMPLE_SHARE, seed=0).groupBy(key).count()
        hot_key_counts = counts.filter(
            col("count") >= HOT_ROWS * _SAMPLE_SHARE
        ).orderBy(desc("count"))
        self.key = key
        self.values = [value for value, _ in hot_key_counts.take(_MAX_HOT_KEYS)]

    def lookup(
        self, rows: DataFrame, table: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Run `lookup` on `rows` selected from the source table, salting the hot keys.

        Hot-key rows from the same input partition share a salt, so no join task receives many more
        of them than a single input task read.
        """
        if not self.values:
            return lookup(rows, table, self.key, how)
        num_salts = when(col(self.key).isin(self.values), _SALTS).otherwise(1)
        salted = rows.withColumn("salt", spark_partition_id() % num_salts)
        replicated = table.withColumn("salt", explode(sequence(lit(0), num_salts - 1)))
        return lookup(salted, replicated, [self.key, "salt"], how).drop("salt")


def _bloom_bits(key: Column, num_blocks: int) -> tuple[Column, Column, Column]:
    """Return the Bloom filter block index, word index and bitmask for a key."""
    key_hash = xxhash64(key)
    hash_chunks = [
        shiftright(key_hash, 6 * n).bitwiseAND(63) for n in range(_BITS_SET_PER_KEY + 1)
    ]
    word, *bit_positions = (chunk.cast("int") for chunk in hash_chunks)
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    block = shiftrightunsigned(key_hash, 6 * len(hash_chunks)) % num_blocks
    return (
        block,
        word % _BLOCK_WORDS,
        reduce(lambda acc, other: acc.bitwiseOR(other), bits),
    )


def _build_bloom_filter(rows: DataFrame, key: str, num_blocks: int) -> DataFrame:
    """Build a Bloom filter in parallel, returning `bloom_words` for each non-empty `bloom_block`."""
    block, word, mask = _bloom_bits(col(key), num_blocks)
    sparse_blocks = (
        rows.groupBy(block.alias("bloom_block"), word.alias("word"))
        .agg(bit_or(mask).alias("bits"))
        .groupBy("bloom_block")
        .agg(map_from_entries(collect_list(struct("word", "bits"))).alias("filled"))
    )
    word_indices = sequence(lit(0), lit(_BLOCK_WORDS - 1))
    words = transform(word_indices, lambda index: try_element_at("filled", index))
    return sparse_blocks.select("bloom_block", words.alias("bloom_words"))


class ReusableJoinSide:
    """A narrow table reused across joins: materialized once, counted, and broadcast if small.

    Unlike Spark's adaptive broadcast, the decision is made before the other side is shuffled.
    """

    def __init__(self, rows: DataFrame):
        self.rows = materialize(rows)
        self.size = self.rows.count()
        broadcast_threshold = rows.sparkSession.conf.get(
            "spark.sql.autoBroadcastJoinThreshold"
        )
        self.is_small = (
            self.size <= BROADCAST_ROWS and not broadcast_threshold.startswith("-")
        )

    def lookup(self, table: DataFrame, on: str) -> DataFrame:
        """Join the materialized rows to `table`, which must have unique join keys."""
        if self.is_small:
            return broadcast(self.rows).join(table, on)
        return lookup(self.rows, table, on)

    def prefilter(self, other: DataFrame, on: str | list[str]) -> DataFrame:
        """Filter `other` with a broadcast semi-join, or return it unchanged if a shuffle is needed."""
        if self.is_small:
            return other.join(broadcast(self.rows.select(on)), on, "left_semi")
        return other

    def sift(self, other: DataFrame, key: str) -> DataFrame:
        """Filter like `prefilter`, falling back to a Bloom filter if the keys cannot be broadcast.

        The filter allows a few false positives. Building it shuffles the keys, so use this only when
        `other` is much larger than the key set.
        """
        if (
            self.is_small
            or self.size > BROADCAST_ROWS * _BLOCK_WORDS * _MAX_KEYS_PER_WORD
        ):
            return self.prefilter(other, key)
        num_blocks = min(
            self.size // (_KEYS_PER_WORD * _BLOCK_WORDS) + 1, BROADCAST_ROWS
        )
        block, word, mask = _bloom_bits(
            col(key).cast(self.rows.schema[key].dataType), num_blocks
        )
        might_contain = get("bloom_words", word).bitwiseAND(mask) == mask
        bloom_filter = broadcast(_build_bloom_filter(self.rows, key, num_blocks))
        return other.join(
            bloom_filter, (block == col("bloom_block")) & might_contain, "left_semi"
        )


class GroupSalt:
    """Adds a salt column `name` that splits large groups of `rows` into buckets by hashing `member_col`.

    Groups of up to `TILE_ROWS` rows stay in one bucket, so the other side of a join is replicated
    only for the keys that need it.
    """

    def __init__(
        self, rows: DataFrame, on: Sequence[str], member_col: str, name: str = "tile"
    ):
        self._on, self._name = list(on), name
        bucket_counts = rows.groupBy(*on).agg(
            ceil(count("*") / TILE_ROWS).alias("tiles")
        )
        large_groups = bucket_counts.filter(col("tiles") > 1)
        self._large = None if large_groups.isEmpty() else materialize(large_groups)
        self.salted = self._tiled(rows, pmod(xxhash64(member_col), "tiles"))

    def repeat(self, other: DataFrame) -> DataFrame:
        """Replicate each row of `other` once per salt bucket of its key."""
        return self._tiled(other, explode(sequence(lit(0), col("tiles") - 1)))

    def _tiled(self, rows: DataFrame, salt_expr: Column) -> DataFrame:
        if self._large is None:
            with_bucket_counts = rows.withColumn("tiles", lit(1).cast("long"))
        else:
            with_bucket_counts = lookup(rows, self._large, self._on, "left").fillna(
                1, subset=["tiles"]
            )
        return with_bucket_counts.withColumn(self._name, salt_expr).drop("tiles")


class FanOutJoin:
    """A many-to-many join to group members, where the output is much larger than the input.

    Large groups are salted with `GroupSalt`. The partition count is fixed, because Spark would
    otherwise derive it from the small input size.
    """

    def __init__(self, members: DataFrame, on: Sequence[str], member_col: str):
        self._tiles = GroupSalt(members, on, member_col)
        self._keys = {
            name: col(name).cast(members.schema[name].dataType) for name in on
        }
        num_partitions = int(
            members.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        self._members = self._tiles.salted.repartition(
            num_partitions, *on, "tile"
        ).hint("merge")

    def join(self, rows: DataFrame) -> DataFrame:
        """Join each row in `rows` to every member of its group."""
        # Cast the join keys on this side; casting the members' keys would lose their partitioning.
        replicated = self._tiles.repeat(rows.withColumns(self._keys))
        return replicated.join(self._members, [*self._keys, "tile"]).drop("tile")
