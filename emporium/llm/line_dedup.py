"""Remove boilerplate lines: those that stand on many distinct sites.

One HyperLogLog sketch per line gathers the sites that it occurs on.  Sketches merge by aggregation,
so a line on millions of pages leaves each task as one small sketch.  Lines that may stand on enough sites
are then counted again, on original pages only: by a sketch, and exactly where that is near the threshold.

A page is original if at least an eighth of it, in passages of a few words, occurs in no text before it (texts
are taken in the order of their hashes).  Near copies share more than that, so of a group of them only the first is
original and the group doesn't make its own lines boilerplate.  Pages around which sites put the same frame all
count, also where the frame is most of the page.

Defined cases: lines are compared without blanks at their ends; lines shorter than ``min_chars`` repeat
by chance and stay; a NULL site counts for no site; a NULL text stays NULL; repeated rows are cleaned
alike; a text of nothing but boilerplate has no page to clean and stays whole, so that near-duplicate removal
can keep one of its copies; an empty table gives an empty result.  All columns pass through, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.tables import read_table, settled

#: Sketches of 2^12 registers have a standard error of 1.04 / sqrt(2^12).
LOG_REGISTERS = 12
STANDARD_ERROR = 1.04 / 2 ** (LOG_REGISTERS / 2)
#: Up to six words of a line.  Most passages end with a word that ends in one of a few common characters, so a
#: word that is changed, added or left out changes the passage around it and not the rest of the line.
PASSAGE = r"\S++(?:[^\S\n]++\S++(?<![en.])){0,4}+(?:[^\S\n]++\S++)?+"
#: Of two texts that share 80 percent of all their passages, each has a ninth that the other lacks.
NEW_SHARE = 1 / 8


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def original_texts(docs: DataFrame, among: DataFrame, text: str = "text") -> DataFrame:
    """text_key of each text ``among`` those given of which ``NEW_SHARE`` or more is in no text before it."""
    passages = F.array_distinct(F.regexp_extract_all(text, F.lit(PASSAGE), 0))
    keyed = F.transform(passages, lambda p: F.struct(F.xxhash64(p).alias("key"), F.length(p).alias("size")))
    return (
        docs.select(F.xxhash64(text).alias("text_key"), keyed.alias("passages"))
        .select("text_key", "passages.key", "passages.size")  # two lists of numbers take far less to shuffle than one of structs
        .join(among, "text_key", "left_semi")
        .withColumn("total", F.aggregate("size", F.lit(0), lambda total, size: total + size))
        .select("text_key", "total", F.inline_outer(F.arrays_zip("key", "size")))  # not inline: it would cut the texts twice more, to test for empty lists
        .groupBy("key")  # plain numbers, not a struct of them: Spark merges those by hash, without sorting all passages
        .agg(F.min("text_key").alias("first"), F.min_by("total", "text_key").alias("total"), F.min("size").alias("size"))
        .groupBy(F.col("first").alias("text_key"), "total")
        .agg(F.sum("size").alias("new"))
        .filter(F.col("new") >= NEW_SHARE * F.col("total"))
        .select("text_key")
    )


def boilerplate_lines(docs: DataFrame, min_sites: int, min_chars: int, text: str = "text", site: str = "source") -> DataFrame:
    """Which text holds which boilerplate: text_key, line_keys."""
    lines = (
        docs.select(
            F.xxhash64(text).alias("text_key"), F.col(site).cast("string").alias("site"), F.explode(F.split(text, "\n")).alias("line")
        )
        .filter(F.length(F.trim("line")) >= min_chars)
        .select("text_key", "site", _line_key(F.col("line")).alias("line_key"))
    )
    unsure = max(1.0, 4 * STANDARD_ERROR * min_sites)
    sites = F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(LOG_REGISTERS))).alias("sites")
    spread = lines.groupBy("line_key").agg(sites).filter(F.col("sites") >= min_sites - unsure).select("line_key")
    placed = settled(lines.join(spread, "line_key").distinct())
    framed = settled(placed.join(original_texts(docs, placed.select("text_key").distinct(), text), "text_key", "left_semi"))
    estimated = framed.groupBy("line_key").agg(sites).filter(F.col("sites") >= min_sites - unsure)
    near = estimated.filter(F.col("sites") < min_sites + unsure)
    counted = framed.join(near, "line_key", "left_semi").groupBy("line_key").agg(F.countDistinct("site").alias("sites"))
    framing = estimated.filter(F.col("sites") >= min_sites + unsure).union(counted.filter(F.col("sites") >= min_sites))
    return placed.join(framing, "line_key", "left_semi").groupBy("text_key").agg(F.collect_set("line_key").alias("line_keys"))


def cleaned(
    docs: DataFrame, min_sites: int = 5, min_chars: int = 20, text: str = "text", site: str = "source"
) -> DataFrame:
    """``docs`` as the column ``row``, with the cleaned text and n_removed, the number of lines taken out."""
    found = boilerplate_lines(docs, min_sites, min_chars, text, site)
    body = F.col("row")[text]  # a column of its own would send every text through the join twice
    rest = F.filter(F.split(body, "\n"), lambda line: ~F.array_contains("line_keys", _line_key(line)))
    changed = F.exists("rest", lambda line: F.trim(line) != "")
    return (
        docs.select(F.struct("*").alias("row"), F.xxhash64(text).alias("text_key"))
        .join(found, "text_key", "left")
        .withColumn("rest", F.when(F.col("line_keys").isNotNull(), rest))
        .select(
            "row",
            F.when(changed, F.array_join("rest", "\n")).otherwise(body).alias("text"),
            F.when(changed, F.size(F.split(body, "\n")) - F.size("rest")).otherwise(0).cast("long").alias("n_removed"),
        )
    )


def remove_boilerplate(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """``docs`` with boilerplate lines taken out of their text."""
    return cleaned(docs, text=text, **options).select(F.col("row").withField(f"`{text}`", F.col("text")).alias("row")).select("row.*")


def line_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without its cross-site boilerplate: doc_id, text, n_removed."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return cleaned(docs).select("row.doc_id", "text", "n_removed")
