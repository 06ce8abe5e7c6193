"""Rule-based quality filtering with limits that adapt to each language and source.

Each document is measured once. Mergeable quantile sketches (KLL) then describe
how every measure is spread within a (language, source) group. Faulty documents
stand apart from the others, so their values begin after a jump in the upper half
of a sketch; the limit lies in the middle of that jump. There are no fixed cutoffs.

A group is also held to the limits of its language and of the corpus. Their sketches
are merged from the groups', and large sources weigh no more than others in them. So
a source full of faults does not make them usual, and a group too small to show a
jump of its own still has limits.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from niaga.llm.texts import free_name, per_text
from niaga.session import staged

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\r\x0b\x0c"

#: Shares of a text that are comparable between languages; the length of words is not.
SHARES = ("symbol_share", "repeated_line_share", "repeated_word_share", "capital_share")
MEASURES = (*SHARES, "word_length")
RANKS = [0.5 + i / 800 for i in range(401)]  # where a sketch is read: its upper half
POINTS = 100  # values that stand for a group in the sketches of its language and the corpus


def _repeated_words(words: list[bytes]) -> int:
    """Words inside 3-word windows that occur at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    total = last = 0
    for n, w in enumerate(windows):
        if times[w] > 1:
            total += n + 3 - max(n, last)
            last = n + 3
    return total


def _measure_all(texts: list) -> list:
    out = []
    for text in texts:
        raw = (text or "").encode()
        words = raw.split()
        chars = len(text or "") - (len(raw) - len(raw.translate(None, SPACES)))
        lines = [line for line in raw.split(b"\n") if line.strip()]
        capitals = sum(w.isupper() for w in words)
        out.append((len(words), chars, len(raw) - len(raw.translate(None, SYMBOLS)), len(lines),
                    len(lines) - len(set(lines)), _repeated_words(words), capitals))
    return [list(c) for c in zip(*out)] or [[]] * 7


def measure(text: Column) -> Column:
    """Counts of a text that the rules use; all 0 for null."""
    return per_text("n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, "
                    "n_repeat_words long, n_capital_words long", lambda: _measure_all)(text)


def _shares(m: Column) -> dict[str, Column]:
    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(m[part], m[whole]), F.lit(0.0))
    return {
        "symbol_share": share("n_symbols", "word_chars"),
        "repeated_line_share": share("n_dup_lines", "n_lines"),
        "repeated_word_share": share("n_repeat_words", "n_words"),
        "capital_share": share("n_capital_words", "n_words"),
        "word_length": share("word_chars", "n_words"),
    }


def first_jump(sketch: Column, steepness: float = 5.0, least_values: int = 5) -> Column:
    """Middle of the lowest gap in the upper half of a sketch that sets its tail apart; null if there is none.

    Such a gap is wider than all the range from the median up to it, and over ``steepness``
    times the mean step between the different values beyond it, of which there are at least
    ``least_values``. Single strays and evenly thinning tails are therefore no jump.
    """
    def jump(values: Column) -> Column:
        last = F.size(values) - 1

        def middle(i: Column) -> Column:
            below, above = F.get(values, i), F.get(values, i + 1)
            apart = (above - below > below - F.get(values, F.lit(0))) \
                & ((above - below) * (last - i - 1) > steepness * (F.get(values, last) - above))
            return F.when(apart, (below + above) / 2)
        places = F.when(last >= least_values, F.sequence(F.lit(0), last - least_values))
        return F.get(F.array_compact(F.transform(places, middle)), F.lit(0))

    read = F.when(F.kll_sketch_get_n_double(sketch) > 0, F.kll_sketch_get_quantile_double(sketch, F.array(*map(F.lit, RANKS))))
    return F.get(F.transform(F.array(F.array_sort(F.array_distinct(read))), jump), F.lit(0))  # reads the sketch once


def group_limits(measured: DataFrame, m: Column) -> DataFrame:
    """One row per (language, source) with the upper limit of every measure, null where nothing stands apart.

    The limit is the lowest of those that the sketches of the group, its language and all
    documents give; the length of words is not held against other languages.
    """
    values = measured.select(F.col("lang").alias("lang"), F.col("source").alias("source"),
                             *[v.alias(k) for k, v in _shares(m).items()])
    groups = staged(values.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("docs"), *[F.kll_sketch_agg_double(k).alias(k) for k in MEASURES]), "quality_rules")

    # Up to POINTS evenly spaced values stand for a group, whatever its size.
    ranks = F.array(*[F.lit((i + 0.5) / POINTS) for i in range(POINTS)])
    size = F.least(F.col("docs"), F.lit(POINTS))

    def chosen(k: str) -> Column:
        return F.filter(F.kll_sketch_get_quantile_double(F.col(k), ranks),
                        lambda _, i: F.floor((i + 1) * size / POINTS) > F.floor(i * size / POINTS))

    points = groups.select("lang", F.inline(F.arrays_zip(*[chosen(k).alias(k) for k in MEASURES])).alias(*MEASURES))
    by_lang = points.groupBy(F.col("lang").alias("of_lang")).agg(
        *[first_jump(F.kll_sketch_agg_double(k)).alias(f"lang_{k}") for k in MEASURES])
    overall = points.agg(*[first_jump(F.kll_sketch_agg_double(k)).alias(f"all_{k}") for k in SHARES])
    known = groups.join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang"))).join(F.broadcast(overall))  # one row
    return known.select("lang", "source", *[
        F.least(first_jump(F.col(k)), f"lang_{k}", F.col(f"all_{k}") if k in SHARES else F.lit(None)).alias(k)
        for k in MEASURES])


def judge(measured: DataFrame, m: str, result: str = "verdict", least_words: int = 50,
          repeat_percent: int = 50) -> DataFrame:
    """``measured`` with a struct column ``result``: base_failed, failed (names of the measures over their limit) and kept.

    Needs columns lang, source and ``m``, the struct that ``measure`` returns. The
    base rules are fixed: too few words, or over ``repeat_percent`` of the words in
    repeated 3-word windows. Null languages and sources are groups of their own; null
    and empty texts have no words and fail. A value equal to its limit passes, repeated
    rows count each time, and an empty table gives an empty result.
    """
    found = F.col(m)
    limits = group_limits(measured, found)
    limits = limits.select(F.struct("lang", "source").alias("of"), F.struct(*MEASURES).alias("limits"))
    name = free_name(measured, "limits")
    limits = limits.withColumnRenamed("limits", name)
    joined = measured.join(limits, F.struct("lang", "source").eqNullSafe(limits["of"]), "left").drop(limits["of"])
    base = (found["n_words"] < least_words) | (100 * found["n_repeat_words"] > repeat_percent * found["n_words"])
    failed = F.array_compact(F.array(*[F.when(v > F.col(name)[k], F.lit(k)) for k, v in _shares(found).items()]))
    return joined.withColumn(result, F.struct(
        base.alias("base_failed"), failed.alias("failed"), (~base & (F.size(failed) == 0)).alias("kept"))).drop(name)
