"""Data quality audits of raw deliveries, reporting problems that the loaders silently tolerate."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwire.sources.archives import extract_export_archives
from reelwire.sources.delimited import (
    LAYOUTS,
    Layout,
    lines_of,
    split_lines,
    typed_field,
)
from reelwire.sources.tables import read_table


def audit_fields(lines: DataFrame, layout: Layout) -> DataFrame:
    """Count the parsed, missing, empty and unparseable values of each field across a file's accepted lines."""
    metric_exprs = (
        f"""named_struct(
            'field', '{name}',
            'n_read', count({typed_field(index, data_type)}),
            'n_absent', count_if(size(fields) <= {index}),
            'n_empty', count_if(get(fields, {index}) = ''))"""
        for index, (name, data_type) in enumerate(layout.columns)
    )
    totals = split_lines(lines, layout).selectExpr(
        "count(*) AS n_lines", f"array({', '.join(metric_exprs)}) AS figures"
    )
    field_metrics = totals.select(
        F.lit(layout.file_name).alias("file_name"), "n_lines", F.inline("figures")
    )
    return field_metrics.withColumn(
        "n_unreadable", F.expr("n_lines - n_read - n_absent - n_empty")
    ).drop("n_lines")


def audit_archives(archives: DataFrame) -> DataFrame:
    """Report each archive's `status`, its export files and, for duplicates, the first byte-identical archive."""
    extracted = extract_export_archives(archives, "archive_id")
    contents = extracted.pieces.groupBy(
        F.col("archive_id").alias("first_id"), "archive_sha256"
    ).agg(
        F.sort_array(F.collect_set("file_name")).alias("files"),
        F.max("problem").alias("problem"),
    )
    archive_digests = archives.select("archive_id", "archive_name").join(
        extracted.digests, "archive_id"
    )
    status = (
        F.when(F.col("problem").isNotNull(), "unreadable")
        .when(F.col("files").isNull(), "no export files")
        .when(F.col("archive_id") != F.col("first_id"), "repeat")
        .otherwise("loaded")
    )
    return archive_digests.join(contents, "archive_sha256", "left").select(
        "archive_id",
        "archive_name",
        status.alias("status"),
        F.when(status == "repeat", F.col("first_id")).alias("repeat_of"),
        F.coalesce("files", F.array()).alias("export_files"),
        "problem",
    )


def export_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values of each export field that load as null: missing from a short line, empty, or not an integer."""
    lines = read_table(spark, data_dir, "export_lines")
    return reduce(
        DataFrame.union,
        (audit_fields(lines_of(lines, layout), layout) for layout in LAYOUTS),
    )


def archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each archive as loaded, duplicate, missing export files, or unreadable (must be downloaded again)."""
    return audit_archives(read_table(spark, data_dir, "export_archives"))
