"""Order-dependent operations that never send a whole table or a hot key to a single task."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    call_function,
    col,
    count,
    desc,
    greatest,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    zeroifnull,
)

from gageledger.operators.directory import lookup_numbers
from gageledger.operators.skew import estimate_salt_buckets
from gageledger.runtime import (
    materialize,
    observe_metrics,
    shuffle_partitions,
    repartition_small_input,
)

# `monotonically_increasing_id` stores the row index within a partition in this many low bits.
_ROW_BITS = 33
_MAX_PARTITIONS = 1_000_000
# Each line in a block maps to one bit of a 64-bit mask.
_LINES_PER_BLOCK = 64


def number_rows(rows: DataFrame, output_col: str = "position") -> tuple[DataFrame, int]:
    """Number rows from 1, following any existing sort order, and return them with the row count.

    The rows are materialized so a task retry cannot renumber them. Partition sizes are observed
    during the write, and only one count per partition is collected to the driver.
    """
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    # The sketch is exact as long as its capacity covers every partition.
    size_sketch = call_function(
        "approx_top_k", partition_id, lit(_MAX_PARTITIONS), lit(_MAX_PARTITIONS)
    )
    with_ids, get_metrics = observe_metrics(
        rows.withColumn(output_col, monotonically_increasing_id()),
        sizes=size_sketch,
        rows=count("*"),
    )
    with_ids = materialize(with_ids)
    sizes = dict(get_metrics()["sizes"] or ())
    if sum(sizes.values()) != get_metrics()["rows"]:
        raise ValueError(
            f"Cannot number rows in more than {_MAX_PARTITIONS:,} partitions"
        )
    offsets = list(
        accumulate(
            (sizes.get(p, 0) for p in range(max(sizes, default=0) + 1)), initial=1
        )
    )
    start = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    return (
        with_ids.withColumn(
            output_col, start + col(output_col).bitwiseAND(2**_ROW_BITS - 1)
        ),
        offsets[-1] - 1,
    )


def number_lines(
    rows: DataFrame, file_col: str, line_col: str
) -> tuple[DataFrame, int]:
    """Add a unique `position` ordered by file and line, and return the rows with its upper bound.

    Positions may have gaps. To avoid sorting the rows, only blocks of consecutive lines are sorted,
    and each row adds its offset within its block.
    """
    offset = pmod(line_col, lit(_LINES_PER_BLOCK))
    with_blocks = rows.withColumns(
        {"_block": col(line_col) - offset, "_place": offset.cast("int")}
    )
    duplicate_count = F.expr(
        "count(*) - bit_count(bit_or(shiftleft(1L, _place))) AS repeats"
    )
    sorted_blocks = (
        with_blocks.groupBy(file_col, "_block")
        .agg(duplicate_count)
        .orderBy(file_col, "_block")
    )
    sorted_blocks, get_metrics = observe_metrics(
        sorted_blocks, repeats=F.max("repeats")
    )
    blocks, block_count = number_rows(sorted_blocks.drop("repeats"))

    position = (col("position") - 1) * _LINES_PER_BLOCK + col("_place")
    max_copies = get_metrics()["repeats"] + 1
    copy_number = (
        row_number().over(
            Window.partitionBy(file_col, line_col).orderBy(F.hash(*rows.columns))
        )
        if max_copies > 1
        else 1
    )
    joined = lookup_numbers(
        repartition_small_input(with_blocks, file_col, "_block"),
        blocks,
        [file_col, "_block"],
        spread_by=[line_col],
    )
    numbered = joined.withColumn("position", position * max_copies + copy_number).drop(
        "_block", "_place"
    )
    return numbered, block_count * _LINES_PER_BLOCK * max_copies


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row for each key, preserving its nulls, plus any per-key `aggregates`."""
    return _one_per_key(rows, keys, order, max_by, aggregates)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row for each key, preserving its nulls, plus any per-key `aggregates`."""
    return _one_per_key(rows, keys, order, min_by, aggregates)


def _one_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    select_row: Callable,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    sort_key = struct(*order) if len(order) > 1 else order[0]
    deduplicated = rows.groupBy(*keys).agg(
        select_row(struct(*value_cols), sort_key).alias("_row"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    return deduplicated.select(*keys, "_row.*", *aggregates)


def as_of_join(
    probes: DataFrame, history: DataFrame, key: str, date_col: str, *, after: bool
) -> DataFrame:
    """As-of join each probe row to the nearest `entry` in `history` with the same key.

    The match is the greatest entry on the latest date on or before the probe's or, with `after`, the
    smallest entry on the earliest later date. `probes` must have one row per key and date, and `history`
    is aggregated to the same grain, so the number of dates bounds each window even for a hot key.
    """
    daily = history.groupBy(key, date_col).agg(
        (F.min if after else F.max)("entry").alias("entry")
    )
    combined = probes.withColumn("_probe", lit(True)).unionByName(
        daily.withColumn("_probe", lit(False)), allowMissingColumns=True
    )
    direction = desc if after else asc
    fill_window = (
        Window.partitionBy(key)
        .orderBy(direction(date_col), direction("_probe"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = combined.withColumn(
        "entry", last("entry", ignorenulls=True).over(fill_window)
    )
    return filled.filter("_probe").drop("_probe")


@dataclass(frozen=True)
class Timeline:
    """Skew-tolerant window functions over each key's ordered rows.

    Non-skewed keys use a plain window. Rows with hot keys are range-partitioned into consecutive
    blocks that are windowed separately, and a few rows per block propagate results across block
    boundaries. `order` must not have ties within a key.
    """

    keys: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame
    blocks: DataFrame | None

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Timeline":
        """Split `rows` by key skew. They are read more than once, so pass a scan or a materialized DataFrame."""
        salt_buckets = estimate_salt_buckets(rows, keys)
        if salt_buckets is None:
            return cls(keys, order, rows, None)
        skewed_rows = rows.filter(salt_buckets > 1).repartitionByRange(
            shuffle_partitions(rows.sparkSession), *keys, *order
        )
        blocks = materialize(skewed_rows.withColumn("_block", spark_partition_id()))
        return cls(keys, order, rows.filter(salt_buckets == 1), blocks)

    def rows(self) -> DataFrame:
        """Return all rows, including any added columns."""
        if self.blocks is None:
            return self.ordinary
        return self.ordinary.unionByName(self.blocks.drop("_block"))

    def look_back(
        self, max_lag: int, build_columns: Callable[[WindowSpec], dict[str, Column]]
    ) -> "Timeline":
        """Add window columns that read at most `max_lag` preceding rows."""
        ordinary = self.ordinary.withColumns(build_columns(self._by_key))
        if self.blocks is None:
            return replace(self, ordinary=ordinary)
        flagged = self._dealt_out(self.blocks).withColumns(
            {
                "_opens": row_number().over(self._by_block) <= max_lag,
                "_closes": lead("_block", max_lag).over(self._by_block).isNull(),
            }
        )
        interior = flagged.withColumns(build_columns(self._by_block)).filter(
            "NOT _opens"
        )
        boundary = (
            flagged.filter("_opens OR _closes")
            .withColumns(build_columns(self._by_key))
            .filter("_opens")
        )
        return replace(
            self,
            ordinary=ordinary,
            blocks=interior.unionByName(boundary).drop("_opens", "_closes"),
        )

    def sum_before(self, output_col: str, value: Column) -> "Timeline":
        """Add the running sum of `value` over the key's preceding rows, or 0 if there are none."""
        return self._before(
            output_col, value, F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b)
        )

    def max_before(self, output_col: str, value: Column) -> "Timeline":
        """Add the running maximum of `value` over the key's preceding rows, or null if there are none."""
        return self._before(output_col, value, F.max, greatest)

    def _before(
        self, output_col: str, value: Column, aggregate: Callable, combine: Callable
    ) -> "Timeline":
        def aggregate_preceding(column: Column, window: WindowSpec) -> Column:
            return aggregate(column).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )

        ordinary = self.ordinary.withColumn(
            output_col, combine(aggregate_preceding(value, self._by_key), lit(None))
        )
        if self.blocks is None:
            return replace(self, ordinary=ordinary)
        blocks = self.blocks.withColumn("_key", struct(*self.keys))
        prefix_aggregate = aggregate_preceding(
            col("_carry"), Window.partitionBy("_key").orderBy("_block")
        )
        block_prefixes = (
            blocks.groupBy("_key", "_block")
            .agg(aggregate(value).alias("_carry"))
            .withColumn("_carry", prefix_aggregate)
        )
        # Blocks are range partitions, so there are at most two prefix rows per shuffle partition to broadcast.
        combined = (
            self._dealt_out(blocks)
            .withColumn(output_col, aggregate_preceding(value, self._by_block))
            .join(broadcast(block_prefixes), ["_key", "_block"])
            .withColumn(output_col, combine(col(output_col), col("_carry")))
        )
        return replace(self, ordinary=ordinary, blocks=combined.drop("_key", "_carry"))

    def _dealt_out(self, blocks: DataFrame) -> DataFrame:
        # Repartition explicitly: sorted rows of one key compress so well that AQE would coalesce the blocks.
        return blocks.repartitionById(shuffle_partitions(blocks.sparkSession), "_block")

    @property
    def _by_key(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    @property
    def _by_block(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_block").orderBy(*self.order)
