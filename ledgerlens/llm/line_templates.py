"""Repeated boilerplate lines, found with a log-template tree.

The tree has a fixed depth: a line goes to the leaf of its token count and its
leading tokens. Within a leaf, tokens that many documents share at a position
are constants and all others are variable fields, so ``Page 3 of 17`` and
``Page 4 of 20`` are one template. A template that recurs across unrelated
documents is boilerplate and its lines are dropped.

Copies of a whole document also repeat every line, edited copies nearly every
line. So recurrence counts only documents that are unlike each other as a whole:
each document has ``BANDS`` signatures of its word pairs, copies agree in some of
them, and of documents that agree in one a single one counts. However often a
document is copied, it neither makes its own lines boilerplate nor protects a
line that others hold too. Where a line stands and what stands next to it play no
part, so a block of several lines goes as a whole. Whole copies are left to
document de-duplication.

Everything here is DataFrame expressions. Lines leave the scan as narrow hashes,
equal rows are counted before they are shuffled, and a line's text is looked at
only where its leaf recurs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.joins import sized_broadcast
from ledgerlens.session import shared_dir

LEADING_TOKENS = 3
# Shorter lines ("Yes.") recur by chance and are never dropped.
MIN_TOKENS = 4
# Unrelated documents that must hold a template: ten for a short line, and fewer
# the longer it is, as long lines don't recur by chance.
NEEDED = "least(10, greatest(3, ceil(100 / size)))"
# Share of a template's tokens that must be constants.
MIN_CONSTANT = 0.6
# Values of a variable field can be common in a large leaf, and a template can be
# rare in a mixed one. So constants are told by their number alone and also by
# this share of their leaf, and a line is dropped if either template recurs.
COMMON = 0.1

BANDS = 8
# Of the documents that differ in half of the signatures, edited copies seldom differ
# in the others as well; of unrelated documents at least this share does.
MIN_UNRELATED = 0.35

_SIZE = "octet_length(line) - octet_length(replace(line, ' ', '')) + 1"
_LEAF = f"xxhash64(size, substring_index(line, ' ', {LEADING_TOKENS}))"

# The 128 least hashes of a text's word pairs stand for it. A signature is made of
# the five that are least under another hash.
_PAIRS = "transform(words, (word, i) -> xxhash64(word, get(words, i + 1)))"
_LEAST = f"slice(sort_array(array_distinct({_PAIRS})), 1, 128)"
_BANDS = ", ".join(f"xxhash64(slice(sort_array(transform(least, h -> xxhash64(h, {i}))), 1, 5))" for i in range(BANDS))
_SIGNATURES = f"transform(array(split(replace(text, '\\n', ' '), ' ')), words -> {_LEAST})"
_SIGNATURES = f"transform({_SIGNATURES}, least -> array({_BANDS}))[0]"


def parsed_lines(docs: DataFrame) -> DataFrame:
    """One row per line of enough tokens: its place, leaf, masked text and its document's signatures.

    Tokens with a digit are variable fields from the start (``<*>``).
    """
    masked = F.regexp_replace("text", r"(?<!\S)[^\s\d]*+\d\S*", "<*>")
    lines = F.transform(F.split(F.when(F.col("text").rlike(r"\d"), masked).otherwise(F.col("text")), "\n"), F.trim)
    texts = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select(
        "doc_id", F.xxhash64("text").alias("version"), F.expr(_SIGNATURES).alias("signatures"), lines.alias("lines")
    )
    placed = texts.select("doc_id", "version", "signatures", F.posexplode("lines").alias("line_no", "line"))
    sized = placed.withColumn("size", F.expr(_SIZE)).where(F.col("size") >= MIN_TOKENS)
    return sized.withColumn("leaf", F.expr(_LEAF))


def _templates(lines: DataFrame) -> DataFrame:
    """The templates of every distinct line (``leaf, body, template``): the line itself and those constant enough."""
    distinct = lines.groupBy("leaf", "size", "body").agg(
        F.first("line").alias("line"), F.approx_count_distinct(F.col("signatures")[0]).alias("n")
    )
    distinct = distinct.checkpoint()
    tokens = distinct.select("leaf", "size", "body", "n", F.posexplode(F.split("line", " ")).alias("at", "token"))
    totals = distinct.groupBy("leaf").agg(F.sum("n").alias("total"))
    constants = (
        tokens.where(F.col("token") != "<*>")
        .groupBy("leaf", "size", "at", "token")
        .agg(F.sum("n").alias("support"))
        .where(F.expr(f"support >= {NEEDED}"))
        .join(totals, "leaf")
        .select("leaf", "at", "token", F.lit(1).alias("constant"), (F.col("support") >= COMMON * F.col("total")).cast("int").alias("common"))
    )
    fields = tokens.join(constants, ["leaf", "at", "token"], "left")
    found = [F.col("body")]
    sums = []
    for kind in ("constant", "common"):
        is_kind = F.coalesce(kind, F.lit(0))
        sums.append(F.sum(F.when(is_kind == 1, F.xxhash64("at", "token").cast("decimal(38,0)"))).alias(f"{kind}_sum"))
        sums.append(F.avg(is_kind).alias(f"{kind}_share"))
        found.append(F.when(F.col(f"{kind}_share") >= MIN_CONSTANT, F.xxhash64("leaf", f"{kind}_sum")))
    templates = F.array_compact(F.array_distinct(F.array(*found)))
    return fields.groupBy("leaf", "body").agg(*sums).select("leaf", "body", F.explode(templates).alias("template"))


def _recurring(held: DataFrame) -> DataFrame:
    """Templates that enough unrelated documents hold; ``held`` has ``template, size, signatures``.

    One signature after the other, a single document is kept of those that agree
    in it. What is left differs in all of them.
    """
    names = [f"s{i}" for i in range(BANDS)]
    left = held.select("template", "size", *(F.col("signatures")[i].alias(s) for i, s in enumerate(names))).distinct()
    for i, name in enumerate(names[:-1]):
        rest = names[i + 1 :]
        counted = [F.count(F.lit(1)).alias("differ")] if i == BANDS // 2 else [F.sum("differ").alias("differ")] if i > BANDS // 2 else []
        left = left.groupBy("template", "size", name).agg(F.min(F.struct(*rest)).alias("one"), *counted)
        left = left.select("template", "size", "one.*", *(["differ"] if counted else []))
    last = left.groupBy("template", "size", names[-1]).agg(F.sum("differ").alias("differ"))
    found = last.groupBy("template", "size").agg(F.count(F.lit(1)).alias("unrelated"), F.sum("differ").alias("differ"))
    return found.where(F.expr(f"unrelated >= {NEEDED}") & (F.col("unrelated") >= MIN_UNRELATED * F.col("differ"))).select("template")


def boilerplate_lines(docs: DataFrame) -> DataFrame:
    """Lines of recurring templates: ``doc_id, version`` and the ``dropped`` line numbers (from 0)."""
    shared_dir(docs.sparkSession)
    lines = parsed_lines(docs)
    leaves = lines.groupBy("leaf", "size").agg(
        F.count(F.lit(1)).alias("n"), F.min("version").alias("low"), F.max("version").alias("high")
    )
    leaves = leaves.where(F.expr(f"n >= {NEEDED} and low != high")).select("leaf").checkpoint()
    met = lines.join(sized_broadcast(leaves), "leaf").withColumn("body", F.xxhash64("line")).checkpoint()
    places = met.drop("line").join(sized_broadcast(_templates(met).checkpoint()), ["leaf", "body"])
    found = places.join(sized_broadcast(_recurring(places).checkpoint()), "template")
    return found.groupBy("doc_id", "version").agg(F.collect_set("line_no").alias("dropped"))


def drop_boilerplate(docs: DataFrame) -> DataFrame:
    """``docs`` without boilerplate lines, plus ``n_dropped``, the number of lines taken out.

    Every row stays, in full where it holds no boilerplate; a text of nothing
    else becomes empty. Null texts and rows without a ``doc_id`` are returned
    as they are. Copies of a row lose the same lines. A column ``n_dropped`` is
    replaced.
    """
    docs = docs.drop("n_dropped")
    # Longer than any column of the documents, so these names are free.
    mark = "_" * max(map(len, docs.columns))
    found = boilerplate_lines(docs).toDF(f"id{mark}", f"version{mark}", f"dropped{mark}")
    joined = docs.join(found, (docs["doc_id"] == F.col(f"id{mark}")) & (F.xxhash64(docs["text"]) == F.col(f"version{mark}")), "left")
    dropped = F.col(f"dropped{mark}")
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains(dropped, i)), "\n")
    text = F.when(dropped.isNull(), F.col("text")).otherwise(kept)
    columns = [text.alias("text") if c == "text" else joined[c] for c in docs.columns]
    return joined.select(*columns, F.coalesce(F.size(dropped), F.lit(0)).alias("n_dropped"))


def run_drop_boilerplate(spark, root: str) -> DataFrame:
    """The document table without boilerplate lines."""
    return drop_boilerplate(spark.read.parquet(f"{root}/documents.parquet")).select("doc_id", "n_dropped", "text")
