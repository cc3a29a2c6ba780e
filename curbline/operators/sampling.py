"""Stratified samples of an exact size, without sorting a stratum.

Every row gets a pseudo-random priority, and each stratum keeps its lowest. The last row kept lies
very near the sampling fraction (Meng, "Scalable Simple Random Sampling and Stratified Sampling",
2013), so priorities are counted in bands that halve in width toward that point. Whole bands are
taken or left by their counts; only the band at the cut, some square root of the stratum in size,
is ranked.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    isnull,
    lit,
    log2,
    row_number,
    shiftrightunsigned,
    signum,
    struct,
    when,
    xxhash64,
)

from curbline.operators.counting import count_by, total_over
from curbline.operators.skew import aggregate_by_key, lookup
from curbline.storage.scratch import materialize

_PRIORITIES = 2**62


def stratified_sample(
    rows: DataFrame, stratum: str, one_in: int, seed: int
) -> DataFrame:
    """Draw one in ``one_in`` of each stratum's distinct rows, and at least one.

    ``weight`` is the number of distinct rows that a drawn row stands for. The draw depends only
    on the seed and the rows' values, not on their order or partitioning.
    """
    columns = rows.columns
    # Hashing skips nulls, so their positions are hashed too.
    content = xxhash64(lit(seed), *columns, *map(isnull, columns))
    priority = shiftrightunsigned(content, 2) - _PRIORITIES // one_in
    band = (signum("priority") * ceil(log2(F.abs("priority") + 1))).cast("int")
    ranked = rows.withColumn("priority", priority)
    distinct = aggregate_by_key(ranked, "priority", lambda part: part.distinct())

    def banded(table: DataFrame) -> DataFrame:
        # Wrapped in a struct, a null stratum joins like any other.
        return table.withColumns({"stratum": struct(stratum), "band": band})

    below = F.sum("n").over(Window.partitionBy("stratum").orderBy("band")) - col("n")
    cuts = (
        count_by(banded(distinct), "stratum", "band")
        .withColumns({"size": total_over("stratum"), "below": below})
        .withColumn("wanted", ceil(col("size") / one_in))
        .withColumn("wanted_at_cut", col("wanted") - col("below"))
        .where(col("wanted_at_cut").between(1, col("n")))
        .select(
            "stratum",
            col("band").alias("cut"),
            "wanted_at_cut",
            (col("size") / col("wanted")).alias("weight"),
        )
    )

    candidates = lookup(banded(ranked), materialize(cuts, "cuts"), ["stratum"], "inner")
    candidates = candidates.where(col("band") <= col("cut")).distinct()
    is_safe = col("band") < col("cut")
    contest = Window.partitionBy("stratum", when(is_safe, col("priority")))
    return (
        candidates.withColumn(
            "place", row_number().over(contest.orderBy("priority", *columns))
        )
        .where(is_safe | (col("place") <= col("wanted_at_cut")))
        .select(*columns, "weight")
    )
