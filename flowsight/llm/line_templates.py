"""Removal of template lines that recur across documents.

Lines go through a tree of fixed depth, as log parsers build it: first by number of tokens,
then by the leading tokens, with numbers masked.  Tokens stand between
spaces and tabs, however many.  In a leaf, tokens that few documents have at their position are
variable fields.  A template is what stays constant; when it recurs in
enough documents, its lines are boilerplate.  Very short and very long lines have no tree: they
recur only as a whole.

A few copies of a document should not turn its prose into boilerplate.  Equal texts count once.
Near copies are told by the smallest and largest hash among a text's own lines, those that are
not in enough texts to recur; pages that share all but one line thus stay different documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsight.session import discard, saved

DEPTH = 3
MIN_DOCUMENTS = 10
_MOST_SENT = 2_000_000  # texts whose dropped lines are sent to all workers, some 50 bytes each
_BLANKS = " \t\x0b\f\r"
_SPACING = r"[\t\x0B\f\r][ \t\x0B\f\r]*| [ \t\x0B\f\r]+"


def drop_template_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    tokens: tuple[int, int] = (2, 40),
    constant: float = 0.6,
) -> DataFrame:
    """``docs`` (doc_id, text, any others) without template lines in text; n_dropped is added.

    A template needs ``min_documents`` documents and constant tokens in at least the share
    ``constant`` of its positions.  Lines with fewer or more than ``tokens`` tokens go when the
    whole line is in ``min_documents`` documents; numbers are masked in the long ones only, as a
    short line may say nothing but its number.  Blank lines stay.  Line order and the spacing of
    kept lines do not change.  A text of template lines only becomes empty; a null text
    stays null.  An extra column named n_dropped is replaced.
    """
    docs = docs.drop("n_dropped")
    split = F.split("text", "\n", -1)
    parsed = docs.filter("text is not null").select(
        "doc_id",
        F.xxhash64("text").alias("text_key"),
        split.alias("unmasked"),
        F.split(F.regexp_replace(F.regexp_replace("text", _SPACING, " "), "[0-9]+", "#"), "\n", -1).alias("lines"),
    )
    # The whole text is hashed, folded and masked before the lines part, not once for each line.
    lines = parsed.select("doc_id", "text_key", "unmasked", F.posexplode("lines").alias("at", "line"))
    lines = lines.withColumn("line", F.btrim("line", F.lit(_BLANKS))).filter("line <> ''")
    n = F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) + 1
    lines = lines.withColumn("n", n).withColumn("parted", F.col("n").between(*tokens))
    short = F.btrim(F.get("unmasked", F.col("at")), F.lit(_BLANKS))
    lines = lines.withColumn("line", F.when(F.col("n") < tokens[0], short).otherwise(F.col("line"))).drop("unmasked")
    in_tree = F.xxhash64("n", F.substring_index("line", " ", DEPTH))
    lines = lines.withColumn("line_key", F.xxhash64("line"))
    lines = lines.withColumn("leaf", F.when(F.col("parted"), in_tree).otherwise(F.col("line_key"))).drop("n")

    # Splitting and masking cost far more than reading the lines again.
    whole = saved(lines, "lines")
    holders = saved(whole.select("leaf", "line_key", "text_key").distinct(), "line-keys")
    leaves = holders.groupBy("leaf").agg(F.count_distinct("text_key").alias("texts")).filter(F.col("texts") >= min_documents)
    leaves = saved(leaves.select("leaf"), "leaves")
    lines = saved(whole.join(leaves, "leaf", "left_semi"), "leaf-lines")
    discard(whole)
    holders = saved(_documents(holders, min_documents).join(leaves, "leaf", "left_semi").distinct(), "holders")

    kinds = lines.select("leaf", "line_key", "line", "parted").distinct()
    kinds = kinds.join(holders.groupBy("leaf", "line_key").agg(F.count("*").alias("documents")), ["leaf", "line_key"])
    parts = F.when(F.col("parted"), F.split("line", " ")).otherwise(F.array("line"))
    fields = kinds.select("leaf", "line_key", "documents", F.size(parts).alias("n"), F.posexplode(parts).alias("at", "token"))
    fields = saved(fields.withColumn("token", F.xxhash64("token")), "fields")
    fixed = _recurring(fields.drop("n"), holders, min_documents)
    fields = fields.join(fixed, ["leaf", "at", "token"], "left_semi")
    constants = F.sort_array(F.collect_list(F.struct("at", "token")))
    templates = fields.groupBy("leaf", "line_key", "documents", "n").agg(constants.alias("template"))
    templates = templates.filter(F.size("template") >= constant * F.col("n")).withColumn("template", F.xxhash64("template"))
    templates = saved(templates.drop("n"), "templates")
    recurring = _recurring(templates, holders, min_documents)
    boilerplate = templates.join(recurring, ["leaf", "template"], "left_semi").select("leaf", "line_key")

    dropped = lines.join(boilerplate, ["leaf", "line_key"], "left_semi").groupBy("doc_id", "text_key").agg(F.collect_set("at").alias("dropped"))
    dropped = saved(dropped, "dropped-lines")
    discard(lines, holders, templates)
    if dropped.count() <= _MOST_SENT:  # else the texts have to move
        dropped = F.broadcast(dropped)
    dropped = dropped.withColumnsRenamed({"doc_id": "_id", "text_key": "_key"})
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key"))
    kept = F.filter(split, lambda _, at: ~F.array_contains("dropped", at))
    return (
        docs.join(dropped, same, "left")
        .withColumn("text", F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
        .withColumn("n_dropped", F.coalesce(F.size("dropped"), F.lit(0)).cast("bigint"))
        .drop("_id", "_key", "dropped")
    )


def _documents(holders: DataFrame, min_documents: int) -> DataFrame:
    """``holders`` (leaf, line_key, text_key) with the document that each text counts as."""
    shared = holders.groupBy("line_key").agg(F.count("*").alias("texts")).filter(F.col("texts") >= min_documents)
    own = holders.join(shared, "line_key", "left_anti").groupBy("text_key")
    own = own.agg(F.xxhash64(F.min("line_key"), F.max("line_key")).alias("document"))
    # A text of shared lines only is a document of its own.
    document = F.coalesce("document", "text_key").alias("document")
    return holders.join(own, "text_key", "left").select("leaf", "line_key", document)


def _recurring(parts: DataFrame, holders: DataFrame, min_documents: int) -> DataFrame:
    """What ``parts`` (line_key, documents, leaf, others) say of lines in ``min_documents`` distinct documents."""
    keys = [c for c in parts.columns if c not in ("line_key", "documents")]
    counts = parts.groupBy(*keys).agg(F.max("documents").alias("least"), F.sum("documents").alias("most"))
    counts = saved(counts.filter(F.col("most") >= min_documents), "counts")
    # Documents are compared only where no single line has enough of them.
    unsure = parts.join(counts.filter(F.col("least") < min_documents), keys, "left_semi")
    held = unsure.join(holders, ["leaf", "line_key"]).select(*keys, "document").distinct()
    found = held.groupBy(*keys).agg(F.count("*").alias("all")).filter(F.col("all") >= min_documents)
    return counts.filter(F.col("least") >= min_documents).select(*keys).union(found.select(*keys))
