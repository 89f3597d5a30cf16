"""Merkle trees over the paragraphs and sections of a text, built with column expressions only.

Each line is a paragraph. A section ends at a blank line or after a paragraph whose hash is below a
threshold; this content-defined chunking keeps an insertion from shifting all later sections. Each
level is hashed with its own tag and sections include line breaks, so equal roots imply equal texts.

Each paragraph also stores short sentence hashes, used to measure how much of it an edit preserved.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    rtrim,
    sha2,
    size,
    struct,
    substr,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)

from roadledger.llm.arrays import array_sum, let, prefix_scan
from roadledger.llm.corpus import text_or_empty

# Matches a paragraph and its trailing line breaks. The matches cover the whole text.
_LINE_PATTERN = r"[^\r\n]++[\r\n]*+|[\r\n]++"
# A paragraph whose hash sorts before this hex digit (one in eight) ends its section.
_SECTION_BOUNDARY_THRESHOLD = "2"
# Matches a sentence. Those under 16 characters merge with the next, bounding the sentence count.
_SENTENCE_PATTERN = r"(?s)\S.{0,14}+[^.!?。]*+[.!?。]*+"


def _hash(tag: str, content: Column) -> Column:
    return sha2(concat(lit(tag), content), 256).alias("hash")


def _hash_sentences(paragraph: Column) -> Column:
    """Return `hash:length` for each sentence, where the length includes one separator."""
    # Use strings, because Spark intersects arrays of structs in quadratic time.
    sentences = regexp_extract_all(paragraph, lit(_SENTENCE_PATTERN), 0)
    return transform(sentences, lambda s: concat_ws(":", xxhash64(s), length(s) + 1))


def _build_paragraph_nodes(lines: Column) -> Column:
    def build_node(line: Column, line_end: Column) -> Column:
        body = rtrim(line, lit("\r\n"))
        start = line_end - length(line)
        return struct(
            _hash("P", body),
            start.alias("start"),
            (start + length(body)).alias("end"),
            substr(line, length(body) + 1).alias("breaks"),
            _hash_sentences(body).alias("sentences"),
        )

    return zip_with(
        lines, prefix_scan(transform(lines, lambda line: length(line))), build_node
    )


def _build_section_nodes(paragraphs: Column) -> Column:
    def get_section_end(paragraph: Column, index: Column) -> Column:
        is_boundary = (paragraph["hash"] < _SECTION_BOUNDARY_THRESHOLD) | paragraph[
            "breaks"
        ].like("%\n%\n%")
        return when(is_boundary | (index + 1 == size(paragraphs)), index + 1)

    def build_node(children: Column) -> Column:
        parts = transform(
            children, lambda child: concat(child["hash"], child["breaks"])
        )
        return struct(_hash("S", array_join(parts, "")), children.alias("paragraphs"))

    def split_sections(ends: Column) -> Column:
        def slice_paragraphs(end: Column, index: Column) -> Column:
            start = coalesce(get(ends, index - 1), lit(0))
            return F.slice(paragraphs, start + 1, end - start)

        return transform(transform(ends, slice_paragraphs), build_node)

    return let(
        F.filter(transform(paragraphs, get_section_end), lambda end: end.isNotNull()),
        split_sections,
    )


def build_merkle_tree(text: Column | str = "text") -> Column:
    """Build a text's tree: a root `hash` and `sections`, each with a `hash` and `paragraphs`.

    Each paragraph has a `hash`, `start` and `end` offsets in code points, its trailing line
    `breaks`, and its `sentences`.
    """

    def build_root(sections: Column) -> Column:
        return struct(
            _hash("D", array_join(sections["hash"], "")), sections.alias("sections")
        )

    lines = regexp_extract_all(text_or_empty(text), lit(_LINE_PATTERN), 0)
    return let(
        let(let(lines, _build_paragraph_nodes), _build_section_nodes), build_root
    )


def tree_similarity(left: Column, right: Column) -> Column:
    """Return the length-weighted Jaccard similarity of two trees' sentences, from 0 to 1.

    Equal roots short-circuit to 1. Texts that differ only in sentence order or repetition also
    score 1, and differing whitespace-only texts score 0.
    """

    def get_leaves(tree: Column) -> Column:
        return flatten(flatten(tree["sections"]["paragraphs"])["sentences"])

    def sum_lengths(leaves: Column) -> Column:
        return array_sum(
            leaves, lambda leaf: substring_index(leaf, ":", -1).cast("int")
        )

    intersection_length = sum_lengths(
        array_intersect(get_leaves(left), get_leaves(right))
    )
    union_length = sum_lengths(array_union(get_leaves(left), get_leaves(right)))
    jaccard = intersection_length / greatest(union_length, lit(1.0))
    return when(left["hash"] == right["hash"], 1.0).otherwise(jaccard)


def fingerprint_texts(
    docs: DataFrame, compare_columns: Sequence[str] = ()
) -> DataFrame:
    """Add a `fingerprint` column with the Merkle root of each row's `text`.

    Each text column in `compare_columns` adds `<name>_fingerprint` and `near_<name>`, its
    `tree_similarity` to `text`. Nulls are treated as empty, and long texts are hashed in full. Rows
    are processed independently, so ids, ties and duplicates have no effect, and empty input gives
    empty output. Existing columns with the output names are replaced.
    """

    def compare_all(tree: Column) -> Column:
        def compare(other: Column) -> Column:
            return struct(
                other["hash"].alias("hash"), tree_similarity(tree, other).alias("near")
            )

        comparisons = [
            let(build_merkle_tree(name), compare).alias(f"to_{name}")
            for name in compare_columns
        ]
        return struct(tree["hash"].alias("hash"), *comparisons)

    results = col("fingerprint")
    columns = {"fingerprint": results["hash"]}
    for name in compare_columns:
        columns[f"{name}_fingerprint"] = results[f"to_{name}"]["hash"]
        columns[f"near_{name}"] = results[f"to_{name}"]["near"]
    return (
        docs.withColumn("fingerprint", build_merkle_tree())
        .withColumn("fingerprint", let(results, compare_all))
        .withColumns(columns)
    )


def _find_unmatched_nodes(nodes: DataFrame, order: str) -> DataFrame:
    """Return the nodes with no match in the other version (multiset difference by hash)."""
    window = Window.partitionBy("pair", "hash")
    running = window.orderBy("is_new", order).rowsBetween(Window.unboundedPreceding, 0)
    num_old = count_if(~col("is_new"))
    num_new = count_if("is_new")
    is_unmatched = when(
        col("is_new"), num_new.over(running) > num_old.over(window)
    ).otherwise(num_old.over(running) > num_new.over(window))
    return nodes.withColumn("surplus", is_unmatched).filter("surplus")


def diff_paragraphs(versions: DataFrame, old_column: str, new_column: str) -> DataFrame:
    """Diff two text columns by paragraph, returning `doc_id`, `change`, `start` and `end`.

    `removed` spans refer to the old text and `added` spans to the new one. Only sections with
    differing hashes are expanded. Identical texts, moved paragraphs and line break changes produce
    no rows. Nulls are treated as empty, and duplicate rows are reported separately.
    """

    def tag_if_changed(trees: Column) -> Column:
        tagged = transform(
            trees,
            lambda tree, index: struct(
                (index == 1).alias("is_new"), tree.alias("tree")
            ),
        )
        return when(trees[0]["hash"] != trees[1]["hash"], tagged)

    keys = ["pair", "doc_id", "is_new"]
    pairs = versions.select(
        monotonically_increasing_id().alias("pair"),
        "doc_id",
        array(build_merkle_tree(old_column), build_merkle_tree(new_column)).alias(
            "trees"
        ),
    )
    trees = pairs.select("pair", "doc_id", inline(let(col("trees"), tag_if_changed)))
    sections = trees.select(*keys, inline("tree.sections"))
    sections = sections.withColumn("opens_at", col("paragraphs")[0]["start"])
    paragraphs = _find_unmatched_nodes(sections, "opens_at").select(
        *keys, inline("paragraphs")
    )
    change = when(col("is_new"), "added").otherwise("removed")
    return _find_unmatched_nodes(paragraphs, "start").select(
        "doc_id", change.alias("change"), "start", "end"
    )
