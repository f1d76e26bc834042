"""What changed between landings of a day, and between storage and its sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.merge import KEYS
from skyledger.schemas import FLOAT_MEASURES, LABEL_MEASURES, MEASURE_NAMES


def day_revisions(summaries: DataFrame) -> DataFrame:
    """One row per measure that a landing changed against the valid landing of
    the same day before it.  ``summaries`` has one small row per valid landing
    (see :func:`skyledger.operators.day_documents.document_pass`)."""
    order = Window.partitionBy(*KEYS).orderBy("landed_at", "doc_id")
    now = F.struct("doc_id", *MEASURE_NAMES)
    pairs = summaries.select(*KEYS, "landed_at", now.alias("new"), F.lag(now).over(order).alias("old"))

    def change(measure: str) -> Column:
        old, new = F.col(f"old.{measure}"), F.col(f"new.{measure}")
        label, nothing = measure in LABEL_MEASURES, F.lit(None)
        numbers = [(nothing if label else v).cast("double") for v in (old, new)]
        labels = [(v if label else nothing).cast("string") for v in (old, new)]
        return F.struct(
            F.lit(measure).alias("measure"),
            numbers[0].alias("old_number"),
            numbers[1].alias("new_number"),
            labels[0].alias("old_label"),
            labels[1].alias("new_label"),
            (~old.eqNullSafe(new)).alias("changed"),
        )

    changes = F.filter(F.array(*[change(m) for m in MEASURE_NAMES]), lambda c: c.getField("changed"))
    return (
        pairs.where(F.col("old").isNotNull())
        .select(
            *KEYS,
            F.col("new.doc_id").alias("doc_id"),
            F.col("old.doc_id").alias("previous_doc_id"),
            "landed_at",
            F.inline(changes),
        )
        .drop("changed")
    )


def reconcile(stored: DataFrame, source: DataFrame) -> DataFrame:
    """Every station-day of either table: whether both hold it and agree, and
    which measures differ.  Source measures are compared as the 32-bit floats
    that storage keeps."""

    def side(df: DataFrame, name: str) -> DataFrame:
        kept = [F.col(m).cast("float").alias(m) if m in FLOAT_MEASURES else F.col(m) for m in MEASURE_NAMES]
        return df.select(*KEYS, F.struct(*kept).alias(name))

    both = side(stored, "_stored").join(side(source, "_source"), KEYS, "full_outer")
    names = [
        F.when(~F.col(f"_stored.{m}").eqNullSafe(F.col(f"_source.{m}")), F.lit(m)) for m in MEASURE_NAMES
    ]
    paired = F.col("_stored").isNotNull() & F.col("_source").isNotNull()
    status = (
        F.when(F.col("_source").isNull(), "stored_only")
        .when(F.col("_stored").isNull(), "source_only")
        .when(F.size("differing") == 0, "same")
        .otherwise("differs")
    )
    return both.withColumn("differing", F.when(paired, F.array_compact(F.array(*names)))).select(
        *KEYS, status.alias("status"), "differing"
    )
