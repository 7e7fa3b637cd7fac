"""Removal of lines that follow a template recurring across documents.

Lines are parsed by a tree of fixed depth: the number of tokens, then the leading tokens. Fields that hold digits or
addresses are wildcards from the start. The other variable fields show inside a leaf: a token is wording if
enough different lines have it in the same place, and a field otherwise. What is left of a line without its fields is its template, so a
leaf can hold any number of templates, and every line follows exactly one.

Equal lines recur from two different texts on. Where words vary, a template needs more texts and longer lines, since
"The capital of France" and "The capital of Kenya" say different things. Documents with equal texts count as one, so
copies of a document do not make its lines boilerplate.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcast.llm.storage import Workspace

#: Leading tokens that choose the leaf.
DEPTH = 3
#: Share of its tokens that must be wording for a line to follow a template with variable words.
AGREEMENT = 0.7


def _masked(line: Column, min_tokens: int) -> Column:
    """Lower case, with each field that holds a digit or an address as a wildcard if the line has ``min_tokens`` or more."""
    lower = F.lower(line)
    return F.when((F.col("spaces") >= min_tokens - 1) & line.rlike("[0-9@]"), F.regexp_replace(lower, r"[^ 0-9@]*+[0-9@][^ ]*+", "<*>")).otherwise(lower)


def _form() -> Column:
    """The same for lines that are equal but for case and masked fields."""
    return F.xxhash64("masked", "spaces")


def _leaf(start: Column) -> Column:
    """The leaf of a line by its masked leading tokens."""
    return F.xxhash64("spaces", start)


def _lines(docs: DataFrame) -> DataFrame:
    """(row, copy, line_no, line, spaces) of all lines that are not blank, with one space between tokens."""
    lines = docs.select("row", F.xxhash64("text").alias("copy"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    lines = lines.withColumn("line", F.btrim("line", F.lit(" \t\r\u000b\u000c"))).where("line <> ''")
    uneven = reduce(or_, [F.contains("line", F.lit(gap)) for gap in ("  ", "\t", "\r", "\u000b", "\u000c")])
    # Most lines need no rewriting. Filters do not pass an explode, so later ones use the finished line and do not work it out again.
    even = F.when(uneven, F.regexp_replace("line", r"\s+", " ")).otherwise(F.col("line"))
    return lines.select("row", "copy", "line_no", F.explode(F.array(even)).alias("line")).withColumn(
        "spaces", F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" "), F.lit(""))))


def _templates(docs: DataFrame, lines: DataFrame, space: Workspace, min_tokens: int, varied_documents: int, varied_tokens: int) -> DataFrame:
    """(form, template) of the forms whose wording enough different lines of their leaf share."""
    leaves = lines.where("leaf is not null").select("leaf", "form").distinct().groupBy("leaf").agg(F.count("*").alias("forms")).where(
        F.col("forms") >= varied_documents).select("leaf")
    # Texts are read again for the lines of crowded leaves only; each form is then looked at once. Leading tokens show the leaf,
    # so other lines are never masked as a whole.
    start = _masked(F.substring_index("line", " ", DEPTH), min_tokens)
    crowded = _lines(docs).where(F.col("spaces") >= varied_tokens - 1).select("line", "spaces", _leaf(start).alias("leaf")).join(
        space.keep(leaves, "leaves"), "leaf")
    forms = crowded.select("leaf", "spaces", _masked(F.col("line"), min_tokens).alias("masked")).select(
        "leaf", _form().alias("form"), "masked").groupBy("leaf", "form", "masked").agg(F.lit(1))
    tokens = space.keep(forms.select("leaf", "form", F.posexplode(F.split("masked", " ")).alias("place", "token")).select(
        "form", F.xxhash64("leaf", "place", "token").alias("word")), "tokens")
    wording = tokens.groupBy("word").agg(F.count("*").alias("lines")).where(F.col("lines") >= varied_documents)
    parsed = tokens.join(wording, "word", "left").groupBy("form").agg(
        F.count("*").alias("size"), F.count("lines").alias("fixed"), F.bit_xor(F.when(F.col("lines").isNotNull(), F.col("word"))).alias("template"))
    return parsed.where(F.col("fixed") >= AGREEMENT * F.col("size")).select("form", "template")


def recurring_lines(docs: DataFrame, min_documents: int, min_tokens: int, varied_documents: int, varied_tokens: int) -> DataFrame:
    """(row, dropped): numbers of the lines to drop from each row of (row, text)."""
    space = Workspace(docs.sparkSession, "line-templates")
    leaf = F.when(F.col("spaces") >= varied_tokens - 1, _leaf(F.substring_index("masked", " ", DEPTH)))
    lines = space.keep(_lines(docs).withColumn("masked", _masked(F.col("line"), min_tokens)).select(
        "row", "copy", "line_no", _form().alias("form"), leaf.alias("leaf")), "lines")
    # One row for each form and text is enough to tell how often it recurs and who has it first.
    forms = lines.groupBy("form", "copy").agg(F.min("row").alias("row"))
    equal = forms.groupBy("form").agg(F.count("*").alias("texts"), F.min("row").alias("first")).where(F.col("texts") >= min_documents)
    members = space.keep(forms.join(_templates(docs, lines, space, min_tokens, varied_documents, varied_tokens), "form"), "members")
    varied = members.groupBy("template", "copy").agg(F.min("row").alias("row")).groupBy("template").agg(
        F.count("*").alias("texts"), F.min("row").alias("first")).where(F.col("texts") >= varied_documents)
    varied = members.select("form", "template").distinct().join(varied, "template").select("form", "first")
    recurring = equal.select("form", "first").union(varied).groupBy("form").agg(F.min("first").alias("first"))
    return lines.select("row", "line_no", "form").join(recurring, "form").where(F.col("row") != F.col("first")).groupBy("row").agg(
        F.collect_set("line_no").alias("dropped"))


def drop_recurring_lines(docs: DataFrame, min_documents: int = 2, min_tokens: int = 4, varied_documents: int = 10,
                         varied_tokens: int = 8) -> DataFrame:
    """The rows of ``docs`` without lines whose template occurs in enough different texts.

    Lines that are equal but for case and for fields with digits or addresses go from ``min_documents`` texts on. Lines in which other words vary
    go from ``varied_documents`` texts on, if they have ``varied_tokens`` tokens or more. The first document keeps its line, so nothing vanishes from the corpus.
    In lines of fewer than ``min_tokens`` tokens only case may differ; blank lines stay. Adds ``n_lines`` (before) and ``n_dropped``; other columns
    keep their values. A null text stays null, with no lines; a repeated row is treated like the row it repeats.
    """
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "text",
                        F.struct("doc_id", F.xxhash64("text").alias("text")).alias("row"))
    dropped = recurring_lines(keyed.select("row", "text"), min_documents, min_tokens, varied_documents, varied_tokens)
    lines = F.split("text", "\n")
    kept = F.array_join(F.filter(lines, lambda line, i: ~F.array_contains("dropped", i)), "\n")
    joined = keyed.join(dropped.withColumnRenamed("row", "dropped_row"), F.col("row").eqNullSafe(F.col("dropped_row")), "left")
    text = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept)
    return joined.select(*[text.alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns],
                         F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"), F.coalesce(F.size("dropped"), F.lit(0)).alias("n_dropped"))
