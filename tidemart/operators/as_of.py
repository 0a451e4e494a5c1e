"""Facts with the values that held at their own time, from the periods of dimension rows.

Periods have a key, ``valid_from`` (epoch ms) and ``valid_to`` (exclusive; null if they still last);
those of one key never overlap. Dimensions that refer to each other are joined first, period by
period, so that facts need one lookup for a whole chain of dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemart.sources.stores import stored

BOUNDS = ("valid_from", "valid_to")
ALWAYS, NEVER = -(1 << 63), (1 << 63) - 1


def without_gaps(periods: DataFrame, key: str) -> DataFrame:
    """The periods of each key with empty ones (all values null) between, before and after them, and no open bounds."""
    values = [c for c in periods.columns if c not in (key, *BOUNDS)]
    by_time = Window.partitionBy(key).orderBy("valid_from")
    start, end = F.col("valid_from"), F.coalesce("valid_to", F.lit(NEVER))
    known = periods.filter(start.isNotNull() & F.col(key).isNotNull()).select(
        key, start, end.alias("valid_to"), F.struct(*values).alias("values"),
        F.coalesce(F.lead(start).over(by_time), F.lit(NEVER)).alias("next"), F.lag(start).over(by_time).isNull().alias("first"))
    nothing = F.lit(None).cast(known.schema["values"].dataType)

    def piece(start, end, values):
        return F.struct(start.alias("valid_from"), end.alias("valid_to"), values.alias("values"))

    pieces = F.array(piece(F.col("valid_from"), F.col("valid_to"), F.col("values")), piece(F.col("valid_to"), F.col("next"), nothing),
                     piece(F.lit(ALWAYS), F.when(F.col("first"), F.col("valid_from")).otherwise(ALWAYS), nothing))
    return known.select(key, F.inline(F.filter(pieces, lambda p: p["valid_from"] < p["valid_to"]))).select(key, *BOUNDS, "values.*")


def refine(periods: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """Cut ``periods`` wherever the row of ``others`` that they refer to by ``key`` changes, and add its values.

    Both are dimensions, so their size is that of the catalog. Where the other row doesn't
    exist, its values are null.
    """
    added = [c for c in others.columns if c not in (key, *BOUNDS)]
    other = without_gaps(others, key).withColumnsRenamed({"valid_from": "other_from", "valid_to": "other_to"})
    end = F.coalesce("valid_to", F.lit(NEVER))
    joined = periods.withColumn("end", end).join(
        other.withColumnRenamed(key, "other_key"),
        (F.col(key) == F.col("other_key")) & (F.col("valid_from") < F.col("other_to")) & (F.col("other_from") < F.col("end")), "left")
    until = F.least("end", F.coalesce("other_to", F.lit(NEVER)))
    return joined.select(*[c for c in periods.columns if c not in BOUNDS], *added,
                         F.greatest("valid_from", F.coalesce("other_from", F.lit(ALWAYS))).alias("valid_from"),
                         F.when(until < NEVER, until).alias("valid_to"))


def as_of_join(facts: DataFrame, periods: DataFrame, key: str, time: str, most_rows: int = 1 << 20) -> DataFrame:
    """Add to each fact the values of its key's period that holds at ``time``; null if there is none.

    Facts and periods are merged in time order, and each period's values are carried forward to
    the facts that follow it, so a key with many facts and many periods costs no more than their sum.
    Facts of a key with more than ``most_rows`` are dealt over several tasks, each with a copy of that
    key's periods. Facts without a key or time are kept and get no values.
    """
    values = [c for c in periods.columns if c not in (key, *BOUNDS)]
    parts = stored(facts.groupBy(key).agg(F.ceil(F.count("*") / most_rows).cast("int").alias("parts")).filter("parts > 1"), "busy-keys")
    fact, period = F.struct(*[F.col(c) for c in facts.columns]), F.struct("valid_to", *values)
    digest = F.xxhash64(*[F.col(c) for c in facts.columns])
    part = F.when(F.col(key).isNull(), F.pmod(digest, F.lit(1 << 12))).otherwise(F.pmod(digest, F.coalesce("parts", F.lit(1)))).cast("int")
    asked = facts.join(parts, key, "left").select(F.col(key).alias("key"), part.alias("part"), F.col(time).alias("at"), fact.alias("fact"))
    known = periods.filter(F.col(key).isNotNull() & F.col("valid_from").isNotNull()).join(parts, key, "left").select(
        F.col(key).alias("key"), F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("part"),
        F.col("valid_from").alias("at"), period.alias("period"))
    merged = asked.unionByName(known, allowMissingColumns=True)
    so_far = Window.partitionBy("key", "part").orderBy("at", F.col("fact").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = merged.withColumn("held", F.last("period", ignorenulls=True).over(so_far)).filter(F.col("fact").isNotNull())
    holds = F.col("held.valid_to").isNull() | (F.col("at") < F.col("held.valid_to"))
    return found.select("fact.*", *[F.when(holds, F.col("held")[v]).alias(v) for v in values])
