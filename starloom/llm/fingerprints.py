"""Document fingerprints as small Merkle trees.

A text's line breaks end its sections.  The ends of sentences, and in a long
sentence every eighth word, end its paragraphs, so an edit only changes the rest
of its sentence.  Paragraphs are hashed, each section hashes the hashes of its
paragraphs, and the root those of its sections.  Equal roots mean equal texts;
where roots differ, the sections and paragraphs that differ show what changed.

A fingerprint is the root (32 hex digits), then for each section a blank, its
hash, and its paragraphs' hashes after dots, cut to 8 digits each.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SENTENCE_END = r"(?<=[.!?|] )"
# Up to eight words; one of more than 11 characters counts as several, so text
# without blanks is cut too.  An empty sentence is one empty paragraph.
_PARAGRAPH = r"(?:\S{1,11}\s?|\s){1,8}|^$"


def _name(value: Column, f) -> Column:
    """``f(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), f)[0]


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of each text; a null text has that of an empty one."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    cut = lambda s: F.flatten(F.transform(F.split(s, _SENTENCE_END), lambda p: F.regexp_extract_all(p, F.lit(_PARAGRAPH), F.lit(0))))
    paragraphs = F.transform(F.split(text, "\n"), lambda s: F.transform(cut(s), F.md5))
    sections = lambda tree: F.transform(tree, lambda p: F.struct(F.md5(F.array_join(p, "")).alias("hash"), p.alias("leaves")))
    short = lambda s: F.concat(F.lit(" "), F.left(s["hash"], F.lit(8)), F.lit("."),
                               F.array_join(F.transform(s["leaves"], lambda h: F.left(h, F.lit(8))), "."))
    whole = lambda t: F.concat(F.md5(F.array_join(F.transform(t, lambda s: s["hash"]), "")), F.array_join(F.transform(t, short), ""))
    return _name(sections(paragraphs), whole)


def root(fingerprint: Column) -> Column:
    """Equal for equal texts only."""
    return F.left(fingerprint, F.lit(32))


def _nodes(fingerprint: Column) -> Column:
    """The hashes of all sections and paragraphs, each with the number of its
    occurrence, so that repeated ones count as often as they occur."""
    hashes = F.array_join(F.array_sort(F.split(F.substr(fingerprint, F.lit(34)), "[ .]")), "")
    runs = F.regexp_extract_all(hashes, F.lit(r"(.{8})\1*+"), F.lit(0))
    times = lambda r: F.sequence(F.lit(1), (F.length(r) / 8).cast("int"))
    return F.flatten(F.transform(runs, lambda r: F.transform(times(r), lambda i: F.concat(F.left(r, F.lit(8)), i.cast("string")))))


def likeness(a: Column, b: Column) -> Column:
    """Share of sections and paragraphs, out of the richer text's, that both
    texts have; 1 for equal texts."""
    both = lambda x: F.size(F.array_intersect(x["a"], x["b"])) / F.greatest(F.size(x["a"]), F.size(x["b"]))
    return F.when(root(a) == root(b), 1.0).otherwise(_name(F.struct(_nodes(a).alias("a"), _nodes(b).alias("b")), both))


def _missing(a: Column, b: Column) -> Column:
    """Places (from 0) of the elements of ``a`` that ``b`` doesn't have."""
    mark = lambda x: F.filter(F.transform(x["a"], lambda s, i: F.when(~F.array_contains(x["b"], s), i)), lambda i: i.isNotNull())
    return _name(F.struct(a.alias("a"), b.alias("b")), mark)


def changed_sections(a: Column, b: Column) -> Column:
    """Numbers (from 0) of the sections of ``a`` that ``b`` doesn't have as they are."""
    sections = lambda f: F.transform(F.split(F.substr(f, F.lit(34)), " "), lambda s: F.left(s, F.lit(8)))
    return _missing(sections(a), sections(b))


def changed_paragraphs(a: Column, b: Column) -> Column:
    """Numbers (from 0, through all sections) of the paragraphs of ``a`` that ``b`` doesn't have."""
    paragraphs = lambda f: F.regexp_extract_all(f, F.lit(r"\.(.{8})"), F.lit(1))
    return _missing(paragraphs(a), paragraphs(b))
