"""Merkle-tree fingerprints that test texts for equality and locate edits.

A text's lines are its sections, and each is made of paragraphs: runs of up to
eight words, since corpora often keep a whole page on one line.  A section's
hash covers those of its paragraphs, and the root's those of the sections.
The fingerprint spells the tree out: the root, then for each section the short
hashes of its paragraphs.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelprep.llm.tables import bound

#: Up to eight words with the blank or line end behind each; together the matches are the text.
PARAGRAPH = r"(?:[^ \n]* ){0,7}[^ \n]*(?:[ \n]|$)"
#: Hexadecimal digits that stand for a paragraph in the fingerprint.
SHORT = 8


def fingerprint(text: Column) -> Column:
    """``root:section/section/...``, a section being its paragraphs' short hashes in a row.

    Equal texts have equal fingerprints, and different texts different roots.
    A null text has the fingerprint of an empty one.
    """
    lines = F.split(F.coalesce(text, F.lit("")), "\n", -1)
    parts = F.transform(lines, lambda line: F.filter(F.regexp_extract_all(line, F.lit(PARAGRAPH), F.lit(0)), lambda p: p != ""))
    hashes = F.transform(parts, lambda line: F.transform(line, lambda p: F.md5(p.cast("binary"))))
    root = F.sha2(F.array_join(F.transform(hashes, lambda s: F.md5(F.array_join(s, "").cast("binary"))), ""), 256)
    shown = F.array_join(F.transform(hashes, lambda s: F.array_join(F.transform(s, lambda p: F.left(p, F.lit(SHORT))), "")), "/")
    return F.concat_ws(":", root, shown)


def sections(fp: Column) -> Column:
    return F.split(F.substring_index(fp, ":", -1), "/", -1)


def paragraphs(fp: Column) -> Column:
    """The short hashes of all paragraphs, without repeats."""
    return F.array_distinct(F.regexp_extract_all(F.substring_index(fp, ":", -1), F.lit(f"[0-9a-f]{{{SHORT}}}"), F.lit(0)))


def likeness(a: Column, b: Column) -> Column:
    """Share of paragraphs that two fingerprints have in common, from 0 to 1; equal roots give 1."""
    x, y = paragraphs(a), paragraphs(b)
    same = F.substring_index(a, ":", 1) == F.substring_index(b, ":", 1)
    return F.when(same, 1.0).otherwise(2.0 * F.size(F.array_intersect(x, y)) / F.greatest(F.size(x) + F.size(y), F.lit(1)))


def same_start(a: Column, b: Column) -> Column:
    """How many entries two arrays have in common before they first differ."""
    first = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
    return bound(first.cast("int"), lambda at: F.when(at > 0, at - 1).otherwise(F.size(a)))


def differing(old: Column, new: Column) -> Column:
    """Where two arrays differ: ``at`` (from 0) and ``change``, which is changed, removed or added.

    What is equal at both ends is left out first, so that one entry more or
    less does not shift all others; the stretch between is compared by
    position.  ``at`` counts in the old array for what was removed.
    """

    def between(start: Column, end: Column) -> Column:
        had, has = (lambda i: i < F.size(old) - end), (lambda i: i < F.size(new) - end)
        other = lambda i: (i >= start) & (had(i) | has(i)) & ~(had(i) & has(i) & F.get(old, i).eqNullSafe(F.get(new, i)))
        change = lambda i: F.when(had(i) & has(i), "changed").when(had(i), "removed").otherwise("added")
        places = F.filter(F.sequence(F.lit(0), F.greatest(F.size(old), F.size(new))), other)
        return F.transform(places, lambda i: F.struct(i.alias("at"), change(i).alias("change")))

    rest = lambda x, start: F.reverse(F.slice(x, start + 1, F.size(x)))
    return bound(same_start(old, new), lambda start: bound(same_start(rest(old, start), rest(new, start)), lambda end: between(start, end)))


def edits(old: Column, new: Column) -> Column:
    """Where the trees of two fingerprints differ: ``section``, ``change`` and the section's ``paragraphs`` that differ.

    Sections and paragraphs are told as by ``differing``; moved ones are
    changed, or removed and added, where they stood and where they stand.
    """
    parts = lambda section: F.regexp_extract_all(F.coalesce(section, F.lit("")), F.lit(f"[0-9a-f]{{{SHORT}}}"), F.lit(0))

    def branches(trees: Column) -> Column:
        def branch(d: Column) -> Column:
            before = F.when(d["change"] != "added", F.get(trees["old"], d["at"]))
            after = F.when(d["change"] != "removed", F.get(trees["new"], d["at"]))
            found = bound(F.struct(parts(before).alias("old"), parts(after).alias("new")), lambda p: differing(p["old"], p["new"]))
            return F.struct(d["at"].alias("section"), d["change"].alias("change"), found.alias("paragraphs"))

        return F.transform(differing(trees["old"], trees["new"]), branch)

    return bound(F.struct(sections(old).alias("old"), sections(new).alias("new")), branches)


def edited_sections(old: Column, new: Column) -> Column:
    """Numbers (from 0) of the sections that were changed, removed or added."""
    return F.transform(edits(old, new), lambda e: e["section"])
