"""Remove boilerplate lines by template mining, using only built-in DataFrame functions.

Lines are parsed with a fixed-depth tree, as in Drain (He, Zhu, Zheng and Lyu, 2017): the first level is
a line's token count and the next levels are its leading tokens. Drain then compares the lines in a leaf
sequentially. This implementation counts token frequencies at each position instead, so the result doesn't
depend on line order and no leaf has to fit in a single task.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_intersect,
    array_join,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_distinct,
    exists,
    explode,
    expr,
    greatest,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from wardsight.llm.documents import (
    KEY_COLUMNS,
    join_back,
    join_document_results,
    select_keyed_texts,
    row_count,
    settle,
    materialize_and_clean_up,
    temp_column_name,
)
from wardsight.operators.skew import spread

WILDCARD = "<*>"

# Tokens matching this pattern (numbers, email addresses and URLs) are masked as variable fields up front.
_VARIABLE_PATTERN = "[0-9@]|://"

# The bitmap of frequent leaves has at most 2^20 64-bit words, regardless of the number of leaves.
_SLOT_BITS = 20


@dataclass(frozen=True)
class TemplateTree:
    """Settings for extracting line templates and deciding which ones are recurring.

    min_documents: a template is recurring if it appears in this many distinct texts. Exact duplicates count
        once, so a heavily duplicated document isn't treated as boilerplate.
    depth: the number of leading tokens on the path to a leaf.
    support: a token is constant if this fraction of the lines in its leaf have it at the same position.
    similarity, min_constants: the minimum fraction and number of a line's tokens after the path that must be
        constant for its other tokens to become wildcards.
    """

    min_documents: int = 5
    depth: int = 2
    support: float = 0.1
    similarity: float = 0.6
    min_constants: int = 2


def drop_template_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree(), keep_first: bool = False
) -> DataFrame:
    """Remove lines that match a recurring template from ``text``, and add ``n_lines`` and ``n_dropped``.

    Lines are split on line feeds and may be of any length. Blank lines are always kept, and a null text
    stays null and has zero lines. No rows are dropped, though a text may end up empty. Duplicate rows count
    once and get the same result. With ``keep_first``, a template is kept in the documents with the lowest
    id that contain it; a null id never counts as the lowest.
    """
    result_col = temp_column_name()
    lines_col = temp_column_name()
    dropped_lines = materialize_and_clean_up(
        docs.sparkSession,
        lambda: _find_recurring_lines(docs, tree, keep_first),
        "dropped-lines",
    )
    joined = join_document_results(docs, dropped_lines, result_col).withColumn(
        lines_col, split("text", "\n")
    )
    dropped_indices = col(result_col)["numbers"]
    n_lines = array_size(lines_col)
    remaining_indices = array_except(sequence(lit(0), n_lines - 1), dropped_indices)
    cleaned_text = array_join(
        transform(remaining_indices, lambda index: col(lines_col)[index]), "\n"
    )
    output_columns = {
        "text": when(dropped_indices.isNull(), col("text")).otherwise(cleaned_text),
        "n_lines": coalesce(n_lines, lit(0)).cast("long"),
        "n_dropped": coalesce(array_size(dropped_indices), lit(0)).cast("long"),
    }
    return joined.withColumns(output_columns).drop(result_col, lines_col)


def _find_recurring_lines(
    docs: DataFrame, tree: TemplateTree, keep_first: bool
) -> DataFrame:
    """Return the line ``numbers`` to drop per document. A line matches its own ``shape`` and possibly a more general template."""
    lines = settle(_parse_lines(docs, tree.depth), "lines")
    exact_templates = lines.select(
        *KEY_COLUMNS, "line_no", "leaf", col("shape").alias("template")
    )
    occurrences = exact_templates.unionByName(
        settle(_extract_templates(lines, tree), "generalised-lines")
    )
    template_stats = occurrences.groupBy("leaf", "template").agg(
        count_distinct("text_key").alias("n_texts"),
        F.min("doc_id").alias("first_id"),
        row_count(),
    )
    recurring = join_back(
        occurrences,
        template_stats.filter(col("n_texts") >= tree.min_documents),
        "leaf",
        "template",
    )
    if keep_first:
        recurring = recurring.filter("doc_id IS NULL OR doc_id > first_id")
    return recurring.groupBy(*KEY_COLUMNS).agg(collect_set("line_no").alias("numbers"))


def _parse_lines(docs: DataFrame, depth: int) -> DataFrame:
    """Return one row per non-blank line, with its ``leaf``, its ``masked`` tokens and their hash as ``shape``."""
    lines = spread(select_keyed_texts(docs)).select(
        *KEY_COLUMNS, posexplode(split("text", "\n")).alias("line_no", "line")
    )
    words = regexp_extract_all("line", lit(r"\S+"), 0)
    lines = lines.filter(col("line").rlike(r"\S")).withColumn("words", words)

    # Lines with only variable fields, such as a row of numbers, stay unmasked so they match only identical lines.
    should_mask = col("line").rlike(_VARIABLE_PATTERN) & exists(
        "words", lambda word: ~word.rlike(_VARIABLE_PATTERN)
    )
    masked = transform(
        "words",
        lambda word: when(word.rlike(_VARIABLE_PATTERN), WILDCARD).otherwise(word),
    )
    return lines.withColumn(
        "tokens", when(should_mask, masked).otherwise(col("words"))
    ).select(
        *KEY_COLUMNS,
        "line_no",
        xxhash64(size("tokens"), F.slice("tokens", 1, depth)).alias("leaf"),
        xxhash64("tokens").alias("shape"),
        concat_ws(" ", "tokens").alias("masked"),
    )


def _prefilter_by_leaf(lines: DataFrame, leaves: DataFrame) -> DataFrame:
    """Keep the lines in these leaves, plus a few false positives, using a broadcast bitmap to avoid shuffling line text."""
    slot = shiftrightunsigned("leaf", 64 - _SLOT_BITS)
    bitmap = leaves.groupBy(slot.alias("slot")).agg(
        expr("bit_or(shiftleft(1L, int(leaf & 63))) AS bits")
    )
    is_bit_set = (slot == col("slot")) & expr("getbit(bits, int(leaf & 63)) = 1")
    return lines.join(broadcast(bitmap), is_bit_set, "left_semi")


def _extract_templates(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return the lines whose tokens are mostly constant within their leaf, with a hash of those tokens as ``template``."""
    leaf_stats = lines.groupBy("leaf").agg(
        count_distinct("shape", "text_key").alias("n_voters"),
        (F.min("shape") != F.max("shape")).alias("varied"),
        row_count(),
    )
    frequent_leaves = settle(
        leaf_stats.filter(col("varied") & (col("n_voters") >= tree.min_documents)),
        "leaves",
    )
    candidates = _prefilter_by_leaf(lines, frequent_leaves)
    leaf_lines = settle(
        join_back(
            candidates, frequent_leaves.withColumn("n_members", col("n_rows")), "leaf"
        ),
        "busy-leaves",
    )

    # A field is a hashed (position, token) pair. Path tokens and wildcards are skipped, as they don't indicate similarity.
    field_hashes = transform(
        split("masked", " "),
        lambda token, position: when(
            (position >= tree.depth) & (token != WILDCARD), xxhash64(position, token)
        ),
    )
    fields = array_compact(field_hashes)
    distinct_lines = leaf_lines.select(
        "leaf", "n_voters", "n_members", "text_key", "masked"
    ).distinct()
    exploded_fields = distinct_lines.select(
        "leaf", "n_voters", "n_members", explode(fields).alias("field")
    )
    min_count = greatest(lit(tree.min_documents), tree.support * col("n_voters"))
    constant_fields = (
        exploded_fields.groupBy(*exploded_fields.columns)
        .count()
        .filter(col("count") >= min_count)
    )

    # Each position has at most 1 / support constant fields, so a leaf's collected list is bounded by its line length.
    leaf_constants = (
        constant_fields.groupBy("leaf", "n_members")
        .agg(collect_list("field"))
        .toDF("leaf", "n_rows", "constants")
    )
    matched = join_back(leaf_lines, leaf_constants, "leaf").withColumn("fields", fields)
    matched = matched.withColumn("fixed", array_intersect("fields", "constants"))
    is_similar = size("fixed") >= greatest(
        lit(tree.min_constants), tree.similarity * size("fields")
    )
    template = explode(when(is_similar, array(xxhash64("fixed"))))
    return matched.select(*KEY_COLUMNS, "line_no", "leaf", template.alias("template"))
