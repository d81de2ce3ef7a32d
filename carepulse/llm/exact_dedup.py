"""Exact deduplication: of texts that are equal but for white space, one stays.

Almost every text of a corpus is unique, and a row that is unique need not be moved to learn that.  So the digests go
through two Bloom filters first.  A filter is a bitmap of the cells that more than one digest falls into; a digest
whose cell is not marked is unique for certain.  The second filter, with another hash, looks again at what the
first let through.  Only rows that both filters suspect are shuffled and compared by digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.session import run_dir

CELLS_PER_ROW = 16

#: The same result by plain grouping, over the view ``documents``.
COPY_GROUPS = r"""
WITH d AS (SELECT doc_id, coalesce(text, '') AS text, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256 FROM documents),
r AS (SELECT *, first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY length(text) DESC, doc_id) AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size FROM d)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256 FROM r
"""


def normalised(text: Column) -> Column:
    """The text that copies have in common: without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[ \t-\r]+", "")


def _suspected(digests: DataFrame, cells: int, seed: int) -> DataFrame:
    """``digests`` with ``suspect``: whether another row falls into the same of ``cells`` filter cells."""
    cell = F.pmod(F.xxhash64("text_sha256", F.lit(seed)), F.lit(cells))
    hit = digests.groupBy(cell.alias("cell")).count().filter("count > 1")
    marks = hit.groupBy(F.bitmap_bucket_number("cell").alias("_part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("_bits"))
    byte = F.conv(F.hex(F.expr("substring(_bits, int(_bit div 8) + 1, 1)")), 16, 10).cast("int")
    located = digests.withColumns({"_part": F.bitmap_bucket_number(cell), "_bit": F.bitmap_bit_position(cell)})
    marked = F.expr("shiftright(_byte, int(_bit % 8)) & 1 = 1")
    return located.join(marks, "_part", "left").withColumn("_byte", byte).withColumn("suspect", F.coalesce(marked, F.lit(False))).select(*digests.columns, "suspect")


def copy_groups(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` the group of equal texts it belongs to and whether it is the one that stays.

    The row with the longest original text stays, then the one with the smallest ``doc_id`` (null ids last).  Null, empty and
    blank texts form one group.  Of rows that agree in id and text, one stays.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "text_digests")
    docs.select(
        "doc_id", F.sha2(normalised(F.col("text")), 256).alias("text_sha256"), F.coalesce(F.char_length("text"), F.lit(0)).alias("chars"),
        F.monotonically_increasing_id().alias("row")).write.parquet(path)
    digests = spark.read.parquet(path)
    cells = max(1, CELLS_PER_ROW * digests.count())
    first = _suspected(digests, cells, 1)
    second = _suspected(first.filter("suspect").drop("suspect"), cells, 2)
    rank = F.struct(-F.col("chars"), F.col("doc_id").isNull(), "doc_id", "row")
    suspects = second.filter("suspect").select("doc_id", "text_sha256", "row", rank.alias("rank"))
    groups = suspects.groupBy("text_sha256").agg(F.min("rank").alias("best"), F.count("*").alias("group_size"))
    grouped = suspects.join(groups, "text_sha256").select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size", (F.col("best.row") == F.col("row")).alias("kept"), "text_sha256")
    unique = first.filter("not suspect").unionByName(second.filter("not suspect")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"), F.lit(True).alias("kept"), "text_sha256")
    return unique.unionByName(grouped)


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that :func:`copy_groups` drops; rows without an id always stay.

    Null and empty texts count as copies of each other.  Of rows that agree in id and text, one stays.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "copy_groups")
    copy_groups(docs).filter("doc_id is not null").write.parquet(path)
    groups = spark.read.parquet(path)
    changed = groups.groupBy("doc_id").agg(F.every("kept").alias("all"), F.some("kept").alias("some")).filter("not all")
    whole = docs.select("doc_id", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))  # the columns of docs may have any name
    out = whole.join(changed, "doc_id", "left_anti")
    repeated = changed.filter("some").select("doc_id")
    if not repeated.isEmpty():
        # ids that several rows have: of these one row for each kept text
        keys = groups.filter("kept").join(repeated, "doc_id").select("doc_id", "text_sha256")
        again = whole.withColumn("text_sha256", F.sha2(normalised(F.col("row.text")), 256)).join(keys, ["doc_id", "text_sha256"], "left_semi")
        out = out.unionByName(again.dropDuplicates(["doc_id", "text_sha256"]).drop("text_sha256"))
    return out.select("row.*")


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are copies of which."""
    return copy_groups(spark.read.parquet(f"{root}/documents.parquet"))
