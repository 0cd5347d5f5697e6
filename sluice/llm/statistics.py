"""Text statistics as Spark columns: counts of words, symbols, repeated lines and repeated word windows.

Everything here is built-in functions over one row, so the statistics cost no shuffle and run wherever
the text is scanned. Words are runs of characters other than space and the control characters 9 to 13.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\f\r"
#: Characters that `n_symbols`, `n_marks`, `n_upper` and `n_digits` count.
COUNTED = {"n_symbols": "[#*$%&|<>]", "n_marks": "!", "n_upper": "[A-Z]", "n_digits": "[0-9]"}


def held(df: DataFrame, **columns: Column) -> DataFrame:
    """Adds columns that later expressions can use many times while each is computed once for a row.

    The optimizer copies a projected expression into its uses, also into functions that run once for each
    array element. It doesn't do so across a generator, and this one gives exactly one row for each row.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def with_statistics(df: DataFrame, names: Sequence[str], text: str = "text") -> DataFrame:
    """`df` with one struct column `stats`, which holds the long fields in `names`. Known fields:

    - n_words, word_chars, n_distinct: words, the characters in them, and different words
    - n_symbols, n_marks, n_upper, n_digits: characters of the classes in COUNTED
    - n_dup_lines: lines with a word that equal an earlier line
    - n_repeat_words: words in windows of three words that occur twice or more, the first one included

    A null or empty text has 0 everywhere. A column `stats` of `df` is replaced; others stay as they are.
    """
    own = "of_text"  # names of helper columns begin with something that no column of df begins with
    while any(c.lower().startswith(own) for c in df.columns):
        own += "_"
    t, words = f"{own}_t", f"{own}_words"
    kept = df.select(*[f"`{c}`" for c in df.columns if c != "stats"], F.coalesce(F.col(f"`{text}`"), F.lit("")).alias(t))
    trimmed = F.btrim(t, F.lit(WHITE))
    kept = held(kept, **{words: F.when(trimmed == "", F.array().cast("array<string>"))
                           .otherwise(F.split(trimmed, "[ \\t\\n\\x0B\\f\\r]+"))})
    values = {"n_words": F.size(words), "word_chars": F.length(F.array_join(words, "")),
              "n_distinct": F.size(F.array_distinct(words))}
    values |= {name: F.regexp_count(t, F.lit(characters)) for name, characters in COUNTED.items()}
    if "n_dup_lines" in names:
        lines = f"{own}_lines"
        kept = held(kept, **{lines: F.filter(F.split(t, "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != "")})
        values["n_dup_lines"] = F.size(lines) - F.size(F.array_distinct(lines))
    if "n_repeat_words" in names:
        kept, values["n_repeat_words"] = _repeats(kept, own)
    kept = held(kept, stats=F.struct(*[values[k].cast("long").alias(k) for k in names]))
    return kept.select(*[f"`{c}`" for c in df.columns if c != "stats"], "stats")


def _repeats(kept: DataFrame, own: str) -> tuple[DataFrame, Column]:
    """Finds repeated windows by sorting a text's window hashes with their places.

    A window is known by its 64-bit hash; within one text, two different ones don't meet in practice. Texts
    without a repeated hash, most of them, are not sorted.
    """
    words, windows, ordered = f"{own}_words", f"{own}_windows", f"{own}_ordered"
    kept = held(kept, **{windows: F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))})
    kept = held(kept, **{ordered: F.when(
        F.size(F.array_distinct(windows)) < F.size(windows),
        F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))))})
    same = lambda x, j: F.coalesce(F.get(ordered, j)["h"] == x["h"], F.lit(False))
    repeated = F.filter(ordered, lambda x, j: same(x, j - 1) | same(x, j + 1))
    covered = F.array_distinct(F.flatten(F.transform(repeated, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))))
    return kept, F.when(F.col(ordered).isNull(), F.lit(0)).otherwise(F.size(covered))
