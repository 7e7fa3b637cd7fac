"""Line-first cleaning: judge each line, drop the failing ones, then reject documents that lost too much text.

A page of good prose often carries menus and notices, so a rule on whole documents either keeps these or loses the
prose. Line rules come first for that reason; the document is judged by what they leave. Measures of repetition and
symbols, which need words and not lines, are counted beside it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcast.llm.words import WHITE_SPACE, hash_words, mix, slices

#: Share of a document's characters that its failing lines may hold.
MOST_LOST = 0.5
#: Words in which a line counts as a notice if it holds one of the phrases below.
NOTICE_WORDS = 25
#: Phrases of notices and controls that surround the text of a page.
NOTICES = ("all rights reserved", "accept cookies", "use of cookies", "uses cookies", "cookie policy", "privacy policy", "terms of use",
           "terms of service", "enable javascript", "javascript is", "lorem ipsum", "click here", "sign in", "sign up", "log in",
           "subscribe", "share this", "read more", "skip to content", "powered by", "licensed under", "released under", "copyright ©")
#: A line of text ends with one of these, perhaps inside quotes or brackets.
SENTENCE_END = r"[.!?…:;。！？؟।][\"'”’»«)）」』\]*_]*$"
#: Between the entries of a menu, a path or a list of tags.
SEPARATORS = r"(?:^|\s)(?:[|>»›·•/\\]|::|->)(?=\s|$)"
#: Runs of marks that no sentence needs.
NOISE = r"[!?#*$%&|<>~=^]{2,}"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOLS = b"#*$%&|<>"


def passes(line: Column) -> Column:
    """Whether a line reads like text: no menu, no notice, an end of a sentence, few runs of marks. Blank lines pass."""
    bare = F.btrim(line, F.lit(" \t\r\u000b\u000c"))
    words = F.regexp_count(bare, F.lit(r"\S+"))
    notice = (words <= NOTICE_WORDS) & F.lower(bare).rlike("|".join(NOTICES))
    return (bare == "") | (F.right(bare, F.lit(6)).rlike(SENTENCE_END) & (5 * F.regexp_count(bare, F.lit(SEPARATORS)) <= words)
                           & (10 * F.regexp_count(bare, F.lit(NOISE)) <= words) & ~notice)


def clean_lines(text: Column) -> Column:
    """The text without its failing lines; null stays null."""
    return F.array_join(F.filter(F.split(text, "\n"), passes), "\n")


def loses_little(text: Column, cleaned: Column, most: float = MOST_LOST) -> Column:
    """Whether cleaning took at most the share ``most`` of the characters, line ends aside; false without text."""
    size = lambda t: F.length(F.replace(t, F.lit("\n"), F.lit("")))
    return F.coalesce((size(cleaned) > 0) & (size(text) - size(cleaned) <= most * size(text)), F.lit(False))


def clean_documents(docs: DataFrame, most: float = MOST_LOST) -> DataFrame:
    """The documents that keep enough text, with cleaned texts.

    All columns keep their names and values but ``text``. Documents without text go; repeated rows are judged alike.
    """
    both = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), clean_lines(F.col("text")).alias("cleaned"))
    return both.where(loses_little(F.col("doc.text"), F.col("cleaned"), most)).select(
        *[F.col("cleaned").alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key whether it occurs twice or more, and whether it occurred before."""
    order = np.argsort(keys, kind="stable")
    equal = keys[order][1:] == keys[order][:-1]
    again = np.concatenate([[False], equal]) if len(keys) else np.zeros(0, bool)
    often = again.copy()
    often[:-1] |= equal
    twice, later = np.empty(len(keys), bool), np.empty(len(keys), bool)
    twice[order], later[order] = often, again
    return twice, later


def _measure(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The measures of a slice of documents, in the order of ``MEASURES``."""
    n = len(offsets) - 1
    words, starts, ends, firsts = hash_words(data, offsets, WHITE_SPACE, fold_case=False)
    owner = np.repeat(np.arange(n), np.diff(firsts))
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    sums = lambda of, values: np.bincount(of, values, n).astype(np.int64)
    symbols = np.concatenate([[0], np.cumsum(np.isin(data, np.frombuffer(_SYMBOLS, np.uint8)))])
    # Lines that hold a word; equal bytes make equal hashes.
    lines, begin, end, first_lines = hash_words(data, offsets, b"\n", fold_case=False)
    of = np.repeat(np.arange(n), np.diff(first_lines))
    filled = np.searchsorted(starts, end) > np.searchsorted(starts, begin)
    lines, of = lines[filled], of[filled]
    again = _repeats(lines ^ mix(of.astype(np.uint64)))[1]
    # Windows of three words inside a document.
    step = np.uint64(0x9E3779B97F4A7C15)
    at = np.flatnonzero(owner[2:] == owner[:-2]) if len(words) > 2 else np.zeros(0, np.int64)
    windows = mix((words[at] * step + words[at + 1]) * step + words[at + 2]) ^ mix(owner[at].astype(np.uint64)) if len(at) else words[:0]
    found = at[_repeats(windows)[0]]
    repeated = np.zeros(len(words), bool)
    for k in range(3):
        repeated[found + k] = True
    return [np.diff(firsts), sums(owner, characters[ends] - characters[starts]), np.diff(symbols[offsets]), sums(of, again), sums(owner, repeated)]


def text_measures(docs: DataFrame, carried: list[str]) -> DataFrame:
    """The ``carried`` columns and five counts of every whole text.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` (lines with a word, equal to an earlier one)
    and ``n_repeat_words`` (words in three-word windows that occur more than once in the text). Null counts as empty.
    Other columns are ignored.
    """
    item = docs.select(*[F.col(f"`{c}`") for c in carried])

    def measure(batches):
        for batch in batches:
            for begin, end, data, offsets in slices(batch.column(len(carried))):
                counts = [pa.array(c.astype(np.int64)) for c in _measure(data, offsets)]
                yield pa.RecordBatch.from_arrays([batch.column(i).slice(begin, end - begin) for i in range(len(carried))] + counts,
                                                 [*carried, *MEASURES])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in item.schema.fields), *(f"{m} long" for m in MEASURES)])
    return docs.select(*[F.col(f"`{c}`") for c in carried], "text").mapInArrow(measure, schema)
