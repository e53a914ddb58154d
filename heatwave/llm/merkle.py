"""Document fingerprints: a Merkle tree over the passages, paragraphs and sections of a text.

Passages are the leaves; they end after certain characters, in any script and
with or without punctuation.  A paragraph is a line and hashes its passages; a
section is a run of paragraphs that ends where a paragraph's hash says so.  So
an edit moves no boundary but its own.  The root hashes the sections.  Equal
roots mean equal texts, and following the nodes that differ leads to what was
edited.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatwave.llm.work import numbered


def _ends(digits: str, marks: str = "") -> str:
    """Pattern of a character's last UTF-8 byte, if the byte's last hex digit is one of ``digits``."""
    single, last = ("".join(rf"\x{high}{low}" for high in highs for low in digits) for highs in ("234567", "89ab"))
    return rf"(?:[{marks}{single}]|[{last}](?![\x80-\xbf]))"


# A passage ends at the first character of the first kind, or, if none is near, of the next kinds, which
# are more frequent.  Only text without any of them is cut by length.  Together the matches cover the text.
PASSAGE = (rf"(?s).{{0,127}}?{_ends('7', '.!?')}|.{{15,127}}?{_ends('5d')}|.{{15,127}}?{_ends('139bf')}"
           r"|.{1,128}(?![\x80-\xbf])|.{1,128}")
# One paragraph in so many ends a section.
SECTION_PARAGRAPHS = 8


def passages(text: Column) -> Column:
    """Per paragraph, the hashes of its passages."""
    return F.transform(_lines(text), lambda line: F.transform(_cut(line), lambda x: F.xxhash64(x)))


def _lines(text: Column) -> Column:
    """Lines with one character per byte, so that the pattern sees how each is encoded."""
    return F.split(F.decode(text.cast("binary"), "ISO-8859-1"), "\n")


def _cut(line: Column) -> Column:
    return F.regexp_extract_all(line, F.lit(PASSAGE), F.lit(0))


def _node(children: Column) -> Column:
    return F.sha2(F.concat_ws(",", children), 256)


def paragraph_nodes(leaves: Column) -> Column:
    return F.transform(leaves, lambda line: _node(line.cast("array<string>")))


def section_ends(paragraphs: Column) -> Column:
    """For each section, how many paragraphs come up to its end."""
    return F.filter(F.sequence(F.lit(1), F.size(paragraphs)), lambda i: (i == F.size(paragraphs)) | (
        F.conv(F.substring(F.element_at(paragraphs, i), 1, 4), 16, 10).cast("int") % SECTION_PARAGRAPHS == 0))


def section_nodes(paragraphs: Column) -> Column:
    """Hashes of the sections, each over the paragraphs up to the next boundary."""
    ends = section_ends(paragraphs)
    starts = F.concat(F.array(F.lit(0)), ends)
    return F.transform(ends, lambda end, i: _node(F.slice(paragraphs, F.get(starts, i) + 1, end - F.get(starts, i))))


def with_tree(df: DataFrame, text: str, prefix: str) -> DataFrame:
    """Add the tree of column ``text``: ``<prefix>leaves``, ``paragraphs``, ``sections`` and ``root``."""
    return (df.withColumn(f"{prefix}leaves", passages(F.col(text)))
            .withColumn(f"{prefix}paragraphs", paragraph_nodes(F.col(f"{prefix}leaves")))
            .withColumn(f"{prefix}sections", section_nodes(F.col(f"{prefix}paragraphs")))
            .withColumn(f"{prefix}root", _node(F.col(f"{prefix}sections"))))


def located_edits(df: DataFrame, before: str, after: str) -> DataFrame:
    """Where two texts of a row differ: adds ``removed``, what only ``before`` has, and ``added``, what only ``after`` has.

    Both are arrays of passages with their ``line`` (from 0), ``start`` and ``end`` in it, in characters, and ``text``.
    The trees are followed from the roots: only sections that the other tree lacks are opened, in them only such
    paragraphs, and in these only such passages.  Equal texts give empty arrays; null is read as empty.  What
    was merely moved is not an edit.
    """
    kept = [F.col(f"`{c}`") for c in df.columns if c not in ("removed", "added")]
    rows = df.select(F.struct(*kept).alias("_row"), *[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(side) for c, side in ((before, "a"), (after, "b"))])
    rows = with_tree(with_tree(rows, "a", "a_"), "b", "b_")
    same, lacks = F.col("a_root") == F.col("b_root"), lambda nodes, node: ~F.array_contains(nodes, node)
    for own, other in ("ab", "ba"):
        nodes, ends = F.col(f"{own}_paragraphs"), section_ends(F.col(f"{own}_paragraphs"))
        opened = F.filter(F.sequence(F.lit(0), F.size(ends) - 1), lambda i: lacks(F.col(f"{other}_sections"), F.get(f"{own}_sections", i)))
        inside = F.flatten(F.transform(opened, lambda i: F.sequence(
            F.when(i == 0, 0).otherwise(F.get(ends, i - 1)), F.get(ends, i) - 1)))
        changed = F.filter(inside, lambda p: lacks(F.col(f"{other}_paragraphs"), F.get(nodes, p)))
        rows = rows.withColumn(f"{own}_changed", F.when(same, F.array().cast("array<int>")).otherwise(changed))

    def only(own: str, other: str) -> Column:
        there = F.flatten(F.transform(f"{other}_changed", lambda p: F.get(f"{other}_leaves", p)))
        characters = lambda x: F.length(F.regexp_replace(x, r"[\x80-\xbf]", ""))

        def spans(p: Column) -> Column:
            pieces = _cut(F.get(_lines(F.col(own)), p))
            new = F.filter(F.sequence(F.lit(0), F.size(pieces)), lambda j: (j < F.size(pieces)) & lacks(there, F.xxhash64(F.get(pieces, j))))
            return F.transform(new, lambda j: F.struct(
                p.alias("line"), characters(F.array_join(F.slice(pieces, 1, j), "")).alias("start"),
                characters(F.array_join(F.slice(pieces, 1, j + 1), "")).alias("end"),
                F.decode(F.encode(F.get(pieces, j), "ISO-8859-1"), "UTF-8").alias("text")))
        return F.flatten(F.transform(f"{own}_changed", spans))

    return rows.select("_row.*", only("a", "b").alias("removed"), only("b", "a").alias("added"))


def leaf_set(leaves: Column) -> Column:
    """The distinct leaves in 31 bits each, small enough to send to another document."""
    return F.array_distinct(F.transform(F.flatten(leaves), lambda x: x.bitwiseAND(F.lit(0x7FFFFFFF)).cast("int")))


def likeness(a: Column, b: Column) -> Column:
    """Share of leaves that two trees have in common, from 0 to 1 (two empty texts: 1)."""
    both = F.size(a) + F.size(b)
    return F.when(both == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(a, b)) / both)


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and a copy whose second half comes from the next document.

    ``docs`` needs ``doc_id`` and ``text`` (null: empty).  The next document
    has the next smaller doc_id; the last one is followed by the first.  Of a
    text with n characters, the last floor(n/2) are replaced by as many from
    the start of the next text, or by all of it.  Returns ``doc_id``,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``, the likeness to the edited and to the
    next text.  Rows that repeat a doc_id and text count once; different texts
    under one doc_id follow each other.  Rows without a doc_id are left out.

    The order is found on ids alone.  Texts then move once to meet their place
    in it, and each sends on only what the document before it needs.
    """
    texts = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("version", F.xxhash64("text"))
    order = texts.select("doc_id", "version", F.length("text").alias("n_chars")).distinct()
    order = numbered(order, ["doc_id", "version"], purpose="fingerprints")
    before = order.select(F.col("doc_id").alias("to_id"), F.col("version").alias("to_version"),
                          F.expr("n_chars div 2").alias("wanted"), F.expr(
                              "(position + total_rows - 1) % total_rows").alias("position"))
    order = order.select("doc_id", "version", "n_chars", "position").join(before, "position").drop("position")
    own = texts.join(order, ["doc_id", "version"])
    own = with_tree(own, "text", "")
    sent = own.select(F.col("to_id").alias("doc_id"), F.col("to_version").alias("version"),
                      F.expr("left(text, int(wanted))").alias("next_head"), leaf_set(F.col("leaves")).alias("next_leaves"))
    met = own.select("doc_id", "version", "n_chars", F.col("root").alias("fingerprint"), leaf_set(F.col("leaves")).alias("own"),
                     F.expr("left(text, int(n_chars - n_chars div 2))").alias("kept")).join(sent, ["doc_id", "version"])
    met = with_tree(met.withColumn("edited", F.concat("kept", "next_head")), "edited", "edited_")
    return met.select(
        "doc_id", F.col("n_chars").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint", F.col("edited_root").alias("edited_fingerprint"),
        likeness(F.col("own"), leaf_set(F.col("edited_leaves"))).alias("near_edited"),
        likeness(F.col("own"), F.col("next_leaves")).alias("near_next")).distinct()
