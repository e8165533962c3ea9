"""Rare spellings that are probably typing errors of frequent ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: most edits between a misspelt value and the right one, and how many times more rows the right one has
EDITS, TIMES = 2, 10


def _piece(text: Column, length: Column, nth: Column, shift: Column) -> Column:
    """One of three pieces of a text of ``length``, read ``shift`` places further on."""
    start = F.floor(length * nth / (EDITS + 1))
    end = F.floor(length * (nth + 1) / (EDITS + 1))
    return F.when(start + shift >= 0, F.substring(text, (start + shift + 1).cast("int"), (end - start).cast("int")))


def misspelt_values(cleaned: DataFrame, fields: tuple[str, ...] = ("product_name", "city")) -> DataFrame:
    """Every value that lies within 2 edits of another one of its field with at least
    10 times its rows, with the nearest such value (then the one with most rows, then
    the first by code point).

    Two edits cannot touch all three pieces of a value, so one piece stands unchanged
    in the misspelling, moved by at most two places. Values meet on such pieces; pairs
    without a common piece are never formed."""
    named = F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields]))
    values = cleaned.select(named).where(F.col("value").isNotNull()).groupBy("field", "value").agg(F.count(F.lit(1)).alias("rows"))
    sized = values.withColumn("size", F.char_length("value"))
    numbers = F.sequence(F.lit(0), F.lit(EDITS))
    around = F.sequence(F.lit(-EDITS), F.lit(EDITS))
    right = sized.select(
        "field", F.col("value").alias("suggestion"), F.col("rows").alias("suggestion_rows"), "size", F.explode(numbers).alias("nth")
    ).withColumn("piece", _piece(F.col("suggestion"), F.col("size"), F.col("nth"), F.lit(0)))
    wrong = (
        sized.withColumn("by", F.explode(around)).withColumn("size", F.col("size") + F.col("by")).where("size >= 0")
        .withColumn("nth", F.explode(numbers)).withColumn("shift", F.explode(around))
    )
    wrong = wrong.withColumn("piece", _piece(F.col("value"), F.col("size"), F.col("nth"), F.col("shift"))).select(
        "field", "value", "rows", "size", "nth", "piece"
    ).distinct()
    met = wrong.join(right, ["field", "size", "nth", "piece"]).where(
        (F.col("suggestion_rows") >= TIMES * F.col("rows")) & (F.col("value") != F.col("suggestion"))
    )
    near = met.withColumn("edits", F.levenshtein("value", "suggestion", EDITS)).where("edits >= 0")
    best = F.min(F.struct("edits", (-F.col("suggestion_rows")).alias("rarity"), "suggestion")).alias("best")
    return near.groupBy("field", "value", "rows").agg(best).select(
        "field", "value", "rows", "best.suggestion", (-F.col("best.rarity")).alias("suggestion_rows"), "best.edits"
    )
