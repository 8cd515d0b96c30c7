"""Fingerprint documents with a Merkle tree, to test equality and to locate edits.

A line of text is a section and each sentence in it a paragraph: an edit then changes few
leaves. Long sentences, and texts without sentence marks, are cut further behind words or characters
that their own hash selects, so the same cuts return behind an edit. A section's hash covers its paragraphs' hashes and the root covers the sections', so
equal roots mean equal texts, and differing sections lead to what was edited.

As text a fingerprint is the root's hash, then for each section ``|`` and the short hashes of
its paragraphs, separated by spaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ROOT_CHARS = 32
_LEAF_CHARS = 10
_SENTENCE_END = r"(?<=[.!?\u061F\u0964] )|(?<=[\u3002\uFF01\uFF1F\uFF61])"
#: Behind a space, or a character of a script without spaces: Thai to Khmer, kana, Han.
_WORD_END = r"(?<=[ \u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF])"
#: Characters of a sentence that stays whole, and of a piece where no word is selected.
_LONG, _PIECE = 100, 50


def _paragraphs(section: Column) -> Column:
    """The sentences of a line, long ones in pieces of about eight words."""
    def pieces(sentence: Column) -> Column:
        # A line holds no line break, so one can mark the cuts.
        marked = F.array_join(F.transform(F.split(sentence, _WORD_END, -1), lambda w: F.when(
            F.pmod(F.xxhash64(w), F.lit(8)) == 0, F.concat(w, F.lit("\n"))).otherwise(w)), "")
        marked = F.regexp_replace(marked, f"([^\n]{{{_PIECE}}})", "$1\n")
        return F.array_remove(F.split(marked, "\n", -1), "")

    sentences = F.split(section, _SENTENCE_END, -1)
    return F.when(F.char_length(section) <= _LONG, sentences).otherwise(
        F.flatten(F.transform(sentences, lambda p: F.when(
            F.char_length(p) <= _LONG, F.array(p)).otherwise(pieces(p)))))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text; a null text counts as empty. Separators belong to the
    paragraph before them, so white space counts too."""
    sections = F.split(F.coalesce(text, F.lit("")), "\n", -1)
    tree = F.transform(sections, lambda s: F.transform(
        _paragraphs(s), lambda p: F.md5(p)))
    root = F.md5(F.array_join(F.transform(tree, lambda s: F.md5(F.array_join(s, ""))), ""))
    short = F.transform(tree, lambda s: F.array_join(
        F.transform(s, lambda p: F.left(p, F.lit(_LEAF_CHARS))), " "))
    return F.concat(root, F.lit("|"), F.array_join(short, "|"))


def _leaves(print_: Column) -> Column:
    return F.array_distinct(F.split(F.substr(print_, F.lit(_ROOT_CHARS + 2)), "[ |]", -1))


def likeness(a: Column, b: Column) -> Column:
    """1 for equal fingerprints, else the share of distinct paragraphs that both texts hold
    (twice the common ones over the sum of both counts)."""
    x, y = _leaves(a), _leaves(b)
    return F.when(a == b, F.lit(1.0)).otherwise(
        2.0 * F.size(F.array_intersect(x, y)) / (F.size(x) + F.size(y)))


def changed_sections(a: Column, b: Column) -> Column:
    """Numbers (from 0) of the sections of ``b`` that ``a`` doesn't hold; none for equal texts."""
    old = F.split(F.substr(a, F.lit(_ROOT_CHARS + 2)), "[|]", -1)
    new = F.split(F.substr(b, F.lit(_ROOT_CHARS + 2)), "[|]", -1)
    return F.filter(F.transform(new, lambda s, i: F.when(~F.array_contains(old, s), i)),
                    lambda i: i.isNotNull())
