"""Removal of boilerplate lines that spread over many sites.

A HyperLogLog sketch of the sites that hold a line is built per line hash and merged by the
aggregation, so a line on every page costs a few hundred bytes. Only lines whose estimate lies
near the threshold get an exact distinct count. Everything is built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_raw

SKETCH_LOG_SIZE = 10
# Three standard errors of a sketch of that size.
ERROR = 0.1
# Two rows are copies if they have this share of the longer one's text in common.
COPY_SHARE = 0.8
# Tasks that the rows of one line are dealt to.
SALTS = 16


def _clean(line: Column) -> Column:
    """A line without regard to case and outer blanks."""
    return F.lower(F.trim(line))


def _line_key(line: Column) -> Column:
    """A hash of the clean line; null for a blank line."""
    return F.when(_clean(line) != "", F.xxhash64(_clean(line)))


def _on_lines(lines: DataFrame, found: DataFrame, how: str = "inner") -> DataFrame:
    """``lines`` joined with ``found`` by line; the rows of a line on very many pages go to several tasks."""
    everywhere = found.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = lines.withColumn("salt", F.pmod(F.xxhash64("doc"), F.lit(SALTS)).cast("int"))
    return salted.join(everywhere, ["line", "salt"], how).drop("salt")


def spread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """``(line, first_doc)`` of the lines of ``lines(line, site, doc)`` on at least ``min_sites`` sites."""
    sketched = (lines.groupBy("line").agg(F.hll_sketch_agg("site", F.lit(SKETCH_LOG_SIZE)).alias("sites"),
                                          F.min("doc").alias("first_doc"))
                .select("line", "first_doc", F.hll_sketch_estimate("sites").alias("estimate"))
                .filter(F.col("estimate") >= min_sites * (1 - ERROR) - 1).checkpoint())
    far = F.col("estimate") > min_sites * (1 + ERROR) + 1
    near = sketched.filter(~far)
    exact = (_on_lines(lines, near.select("line"), "left_semi").groupBy("line", "site").agg(F.lit(1).alias("one"))
             .groupBy("line").agg(F.count("site").alias("exact")).filter(F.col("exact") >= min_sites))
    return (sketched.filter(far).select("line", "first_doc")
            .unionByName(near.join(exact, "line").select("line", "first_doc")))


def _outline(text: Column) -> Column:
    """The distinct lines of a text, each as its length and hash in one string."""
    return F.array_distinct(F.transform(F.split(text, "\n"), lambda line: F.concat_ws(
        ":", F.length(_clean(line)).cast("string"), F.xxhash64(_clean(line)).cast("string"))))


def _chars(outline: Column) -> Column:
    return F.aggregate(outline, F.lit(0), lambda total, line: total + F.substring_index(line, ":", 1).cast("int"))


def _copies(suspects: DataFrame, outlines: DataFrame) -> DataFrame:
    """The ``(body, keeper)`` of ``suspects(doc, body, keeper)`` whose texts are copies of their keeper's.

    ``outlines(doc, body, outline)`` has every row. Equal texts are compared once.
    """
    pairs = suspects.groupBy("body", "keeper").agg(F.min("doc").alias("doc")).join(outlines, ["doc", "body"])
    keepers = outlines.select(F.col("doc").alias("keeper"), F.col("outline").alias("kept"))
    common = _chars(F.array_intersect("outline", "kept"))
    longer = F.greatest(_chars(F.col("outline")), _chars(F.col("kept")))
    return pairs.join(keepers, "keeper").filter(common >= COPY_SHARE * longer).select("body", "keeper").distinct()


def _stays() -> Column:
    """Whether each line stays, up to the last that goes, from the sorted ``places`` of those that go."""
    def run(place: Column, number: Column) -> Column:
        before = F.when(number == 0, -1).otherwise(F.get("places", number - 1))
        return F.concat(F.array_repeat(F.lit(True), place - before - 1), F.array(F.lit(False)))

    return F.flatten(F.transform("places", run))


def remove_spread_lines(docs: DataFrame, min_sites: int = 5, key: str = "doc_id", text: str = "text",
                        site: str = "source") -> DataFrame:
    """``docs`` with all their columns, boilerplate lines cut from ``text``.

    A line counts as boilerplate if rows of at least ``min_sites`` different sites hold it; the row
    with the lowest key keeps it, so its content is never lost. A row that would lose more than half
    of its text stays whole if it is a copy of the row that keeps most of that, for document
    deduplication to decide; any other row loses its boilerplate whatever share it makes up, even all
    of the text. Blank lines stay. Rows with a null key or text are unchanged; a null site counts as
    none. Repeated rows are treated alike. An empty table gives an empty result.
    """
    row = [F.col(key).alias("doc"), F.xxhash64(text).alias("body")]
    # The text is hashed and measured first: beside the explode it would be once for every line.
    texts = docs.select(*row, F.length(text).alias("size"), F.col(site).alias("site"), F.col(text).alias("text"))
    lines = (texts.select("doc", "body", "size", "site", F.posexplode(F.split("text", "\n")).alias("place", "content"))
             .select("doc", "body", "size", "site", "place", F.length("content").alias("chars"),
                     _line_key(F.col("content")).alias("line"))
             .filter("line is not null and doc is not null"))
    spread = spread_lines(lines.select("line", "site", "doc"), min_sites)
    cut = (_on_lines(lines, spread).filter("doc > first_doc").groupBy("doc", "body", "size", "first_doc")
           .agg(F.collect_set(F.struct("place", "chars")).alias("cuts"))
           .withColumn("chars", F.aggregate("cuts.chars", F.lit(0), lambda total, n: total + n))
           .groupBy("doc", "body", "size")
           .agg(F.sort_array(F.flatten(F.collect_list("cuts.place"))).alias("places"), F.sum("chars").alias("lost"),
                F.max(F.struct("chars", "first_doc")).alias("most")).checkpoint())
    cut = cut.select("doc", "body", "places", F.when(2 * F.col("lost") > F.col("size"), F.col("most.first_doc")).alias("keeper"))
    copies = _copies(cut.filter("keeper is not null"), texts.select("doc", "body", _outline(F.col("text")).alias("outline")))
    cut = cut.join(copies, ["body", "keeper"], "left_anti").select("doc", "body", _stays().alias("stays"))
    packed = docs.select(F.struct(*docs.columns).alias("row"), *row).join(cut, ["doc", "body"], "left")
    held = F.col(f"row.{text}")
    left = F.array_join(F.filter(F.split(held, "\n"), lambda _, place: F.coalesce(F.get("stays", place), F.lit(True))), "\n")
    body = F.when(F.col("stays").isNotNull(), left).otherwise(held)
    return packed.select(*[body.alias(c) if c == text else F.col(f"row.{c}").alias(c) for c in docs.columns])


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the lines removed that stand on five or more sources."""
    docs = read_raw(spark, data_dir, "documents")
    return remove_spread_lines(docs).select("doc_id", "source", "text")
