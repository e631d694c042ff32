"""Stable 64-bit trip ids.

A trip line is identified by its file and line number.  The same line can be
loaded twice, and the joins of the enrichment can turn one line into several
rows (a code listed twice in a season, an hour with two weather readings), so
the id also carries a small *variant* number that tells such rows apart:

    trip_id = file_no << 47 | line_no << 20 | variant

A file is numbered in *sections* of 2**27 lines, so line numbers may have any
size: ``file_no`` numbers the sections of all trip files (up to 2**17, ids of
the upper half are negative), ``line_no`` is the position within the section
and ``variant`` is below 2**20.  First sections come before all others, so
most files have one number.  Ids depend only on the content of the tables,
never on partitioning or row order, and computing them needs no global sort.
A row outside these ranges fails the job instead of receiving a clashing id.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.session import bounded_broadcast, cut_lineage

FILE_BITS = 17
LINE_BITS = 27
VARIANT_BITS = 20
SECTION_KEYS = ["source_file", "section"]


def line_section() -> Column:
    """The section of its file that a line lies in: 0 for line numbers below 2**27."""
    return F.coalesce(F.shiftright("line_no", LINE_BITS), F.lit(0)).cast("bigint")


def line_in_section() -> Column:
    return F.col("line_no").bitwiseAND(F.lit((1 << LINE_BITS) - 1))


def file_sections(files: DataFrame, lines: DataFrame) -> DataFrame:
    """The first section of every file of ``files``, and the others in which ``lines`` has rows.

    The filter on line numbers is pushed down, so tables without such lines
    are hardly read.  It runs once, ahead of the jobs that use the numbers.
    """
    far = lines.where(~F.col("line_no").between(0, (1 << LINE_BITS) - 1))
    far = cut_lineage(far.select("source_file", line_section().alias("section")).distinct())
    first = files.select("source_file", F.lit(0).cast("bigint").alias("section"))
    return first.unionByName(far.join(files, "source_file", "left_semi"))


def pack_trip_id(file_no: Column, line_no: Column, variant: Column) -> Column:
    """Combine file number, line number and variant into one bigint id."""
    ok = (
        file_no.between(0, (1 << FILE_BITS) - 1)
        & line_no.between(0, (1 << LINE_BITS) - 1)
        & variant.between(0, (1 << VARIANT_BITS) - 1)
    )
    packed = (
        F.shiftleft(file_no.cast("bigint"), LINE_BITS + VARIANT_BITS)
        .bitwiseOR(F.shiftleft(line_no.cast("bigint"), VARIANT_BITS))
        .bitwiseOR(variant.cast("bigint"))
    )
    return F.when(ok, packed).otherwise(
        F.raise_error(F.lit("trip id out of range: file, line or variant number too large"))
    )


def number_files(sections: DataFrame) -> DataFrame:
    """Number distinct file sections 0, 1, ...: first sections in path order, then the others.

    Distinct sections are few, so the single ordered window runs over a
    table whose size is about the number of files.
    """
    w = Window.orderBy(F.col("section") != 0, *SECTION_KEYS)
    return sections.select(*SECTION_KEYS).distinct().select(
        *SECTION_KEYS, (F.row_number().over(w) - 1).cast("int").alias("file_no")
    )


def register_files(sections: DataFrame, registry: str) -> DataFrame:
    """Numbers of file sections that never change, kept in an append-only table at ``registry``.

    Sections that the registry lacks get the next free numbers, in the order of :func:`number_files`.  A
    table that stores trip ids over several runs needs this, since positions in
    a listing shift when a late file joins it.  One writer at a time.
    """
    spark, schema = sections.sparkSession, "source_file string, section bigint, file_no int"
    # At most 2**FILE_BITS rows.  They are held as values, because a cached plan
    # over the registry's path would keep showing the table as it was.
    try:
        known = {(r.source_file, r.section or 0): r.file_no for r in spark.read.schema(schema).parquet(registry).collect()}
    except AnalysisException:
        known = {}
    first = max(known.values(), default=-1) + 1
    found = {tuple(r) for r in sections.select(*SECTION_KEYS).distinct().collect()}
    missing = sorted(found - known.keys(), key=lambda s: (s[1] != 0, *s))
    new = {section: first + k for k, section in enumerate(missing)}
    if new:
        spark.createDataFrame([(*s, n) for s, n in new.items()], schema).coalesce(1).write.mode("append").parquet(registry)
    return spark.createDataFrame([(*s, n) for s, n in (known | new).items()], schema)


def count_copies(df: DataFrame) -> DataFrame:
    """Collapse identical rows into one row with a ``copies`` count.

    Grouping on every column is pre-aggregated map-side, so even a line
    repeated millions of times shuffles as one row per task; two different
    rows are never merged.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


def expand_copies(df: DataFrame, combos: Column | None = None) -> DataFrame:
    """Undo :func:`count_copies`: one row per copy, with its ``variant`` number.

    ``combos`` (default 1) is the number of rows the same line produced by
    joins, and ``combo`` its position among them; copies take disjoint blocks.
    A ``copy_base`` column, when present, offsets the copy numbers.

    The expansion is a streaming generator in the task that holds the line's
    count: the count itself was pre-aggregated before the shuffle, so a line
    repeated many times never skews the shuffle, and no copy is buffered.
    """
    combos = combos if combos is not None else F.lit(1)
    combo = F.col("combo") if "combo" in df.columns else F.lit(0)
    base = F.col("copy_base") if "copy_base" in df.columns else F.lit(0)
    out = df.withColumn("copy_no", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    out = out.withColumn("variant", (F.col("copy_no") + base) * combos + combo)
    return out.drop("copies", "copy_no", "copy_base")


def assign_trip_id(typed: DataFrame) -> DataFrame:
    """Give every typed trip row a distinct id that a rerun reproduces.

    Returns every input column plus ``trip_id``; copies of a line get
    distinct ids.  One shuffle: the copy count, pre-aggregated.
    """
    files = bounded_broadcast(number_files(typed.select("source_file", line_section().alias("section"))))
    lines = count_copies(typed).withColumn("section", line_section()).join(files, SECTION_KEYS)
    rows = expand_copies(lines)
    return rows.withColumn(
        "trip_id", pack_trip_id(F.col("file_no"), line_in_section(), F.col("variant"))
    ).drop("file_no", "section", "variant")
