"""Near-duplicate texts: which names nearly repeat an earlier kept name.

A text is a near duplicate when its Ratcliff–Obershelp similarity
``2M / (len a + len b)`` to some earlier *kept* text reaches a threshold ``t``;
a text close only to dropped texts is kept. Checking every earlier text is
quadratic, so the work is split into three distributed steps:

1. Candidates. The characters matched by Ratcliff–Obershelp form a common
   subsequence, so ``M`` is at most the longest common subsequence and the
   pair is at most ``(1 - t)(la + lb)`` insertions and deletions apart; the
   lengths also satisfy ``min / max >= t / (2 - t)``. Two lengths thus fix how
   many characters each text may lose until both are equal. Short texts list
   everything that remains after losing that many, and are joined on it. Such
   a join finds the pairs within the bound and hardly any others, and a text has
   only so many neighbours there, however many texts share its first name.
   Before, the vowels of each text are sorted and put last: texts that are equal
   after their losses stay equal, and as vowels repeat a lot, far fewer
   different remainders are left to join.

   Longer texts would have too many remainders. For them an exact partition
   filter turns the bound into an equi-join: a text of length ``l`` is cut
   into ``tau(l) + 1`` even segments, ``tau(l)`` being the largest edit budget
   any partner length allows, and a text within the budget contains at least
   one segment unchanged, shifted by no more than the edits allow. Each text
   indexes its segments and probes, for every partner length it may match,
   only the substrings at those shifts. Joining on (length, segment number,
   segment text) finds every qualifying pair; no pair is missed and no group
   holds texts that share only common letters. A group indexed by too many
   texts (a common name fragment) is split again on the rest of its texts
   rather than joined whole.
2. Verification of each candidate pair with the exact similarity, in an
   Arrow-batched pandas function (Python's ``difflib`` implements the matcher).
3. The greedy rule, in rounds of joins: a text with no similar earlier text is
   kept; one with a similar earlier kept text is dropped; one whose similar
   earlier texts are all dropped is kept. Each round decides at least the
   earliest undecided text, and in practice two or three rounds settle all.

Identical texts are collapsed first: every later copy is a duplicate.
"""

from __future__ import annotations

import difflib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from niaga.session import shared_dir


def similarity(a: str, b: str) -> float:
    """Ratcliff–Obershelp similarity of ``a`` (the later text) to ``b``."""
    return difflib.SequenceMatcher(None, a, b, autojunk=False).ratio()


@F.pandas_udf(DoubleType())
def _similarity(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([similarity(x, y) for x, y in zip(a, b)], dtype="float64")


def _segments(length: Column, tau: Column) -> tuple[Column, Column, Column]:
    """Segment count ``k`` and, as functions of the segment number, its start and length.

    Even partition of ``length`` characters into ``tau + 1`` parts, the longer
    parts last.
    """
    k = tau + 1
    base = F.floor(length / k)
    short = k - length % k

    def start(i: Column) -> Column:
        return i * base + F.greatest(i - short, F.lit(0))

    def size(i: Column) -> Column:
        return base + F.when(i >= short, 1).otherwise(0)

    return k, start, size


def _remove(text: Column, start: Column, size: Column) -> Column:
    """``text`` without the ``size`` characters that begin at 0-based ``start``."""
    return F.concat(F.substring(text, 1, start), F.substring(text, start + size + 1, 1 << 30))


#: Most characters that a text loses when texts are matched by what remains of them.
MOST_CUTS = 3


def _remainders(text: Column, cuts: Column) -> Column:
    """Array of the different texts that remain of ``text`` without ``cuts`` of its characters, at most ``MOST_CUTS``."""
    def cut(found: Column) -> Column:
        """Each found text without one more character, at or after the place of its last cut."""
        return F.flatten(F.transform(found, lambda x: F.when(x["at"] < F.length(x["text"]), F.transform(
            F.sequence(x["at"], F.length(x["text"]) - 1),
            lambda i: F.struct(_remove(x["text"], i, F.lit(1)).alias("text"), i.alias("at"))))
            .otherwise(F.array().cast("array<struct<text:string,at:int>>"))))

    found = F.array(F.struct(text.alias("text"), F.lit(0).alias("at")))
    remaining = F.when(cuts == 0, F.array(text))
    for n in range(1, MOST_CUTS + 1):
        found = cut(found)
        remaining = remaining.when(cuts == n, F.array_distinct(found["text"]))
    return remaining


def _vowels_last(text: Column | str) -> Column:
    """``text`` with the vowels a, e, i, o and u sorted behind its other characters, which keep their order."""
    vowels = F.split(F.regexp_replace(text, "(?i)[^aeiou]", ""), "")
    return F.concat(F.regexp_replace(text, "(?i)[aeiou]", ""), F.array_join(F.array_sort(vowels), ""))


def _tasks(df: DataFrame) -> int:
    """Tasks for steps that make far more work of a small table than its size tells."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def candidate_pairs(texts: DataFrame, threshold: float, hot_group: int = 1_000, max_levels: int = 3,
                    short: int = 24) -> DataFrame:
    """(later id ``a``, earlier id ``b``) pairs of distinct texts that may reach ``threshold``.

    ``texts`` has columns ``id`` and ``text``, one row per distinct text.
    Every pair whose similarity reaches the threshold is among the result.

    Pairs of texts of up to ``short`` characters, of which neither loses more
    than ``MOST_CUTS``, are found by what remains of them, all others by segments.

    A segment shared by very many texts (a common first name at the start of
    names of one length) would make its join group emit every pair of its
    members. Groups indexed by more than ``hot_group`` texts are therefore
    split again instead of joined: both sides drop the shared segment and the
    rest of each text goes through the same partition filter under the same
    edit budget (the edits of a pair that leaves that segment untouched all
    fall in the rest), keyed by the group it came from. The split is exact
    whichever groups take it, so counting only the index side is enough to
    choose them. Up to ``max_levels`` levels are used; the last level joins
    what is left.
    """
    eps = 1e-9
    ratio = threshold / (2 - threshold)
    slack = 1 - threshold

    def budget(length: Column) -> Column:
        partner_max = F.floor(length / F.lit(ratio) + F.lit(eps))
        return F.floor(F.lit(slack) * (length + partner_max) + F.lit(eps)).cast("int")

    def edits(length: Column, partner: Column) -> Column:
        return F.floor(F.lit(slack) * (length + partner) + F.lit(eps)).cast("int")

    def is_partner(length: Column, partner: Column) -> Column:
        return (partner > 0) & (F.abs(length - partner) <= edits(length, partner))

    def cuts(length: Column, partner: Column) -> Column:
        """Characters that a text loses until it equals one of length ``partner``."""
        return F.floor((edits(length, partner) + length - partner) / 2).cast("int")

    def is_short(length: Column, partner: Column) -> Column:
        longer = F.greatest(length, partner)
        return (longer <= short) & (cuts(longer, F.least(length, partner)) <= MOST_CUTS)

    sized = texts.select("id", "text", F.length("text").alias("len")).repartition(_tasks(texts))
    partners = F.sequence(F.ceil(F.col("len") * F.lit(ratio) - F.lit(eps)).cast("int"),
                          F.floor(F.col("len") / F.lit(ratio) + F.lit(eps)).cast("int"))
    paired = sized.select("id", "text", "len", F.explode(partners).alias("plen")).filter(is_partner(F.col("len"), F.col("plen")))
    # What remains of the shorter text is as long as their lengths demand, so the longer one
    # lists its own remainders once for all partners against which it loses as many characters.
    shorter_partners = F.filter(partners, lambda p: is_partner(F.col("len"), p) & (p <= F.col("len")) & is_short(F.col("len"), p))
    longer = sized.select("id", "len", _vowels_last("text").alias("text"),
                          F.explode(F.array_distinct(F.transform(shorter_partners, lambda p: cuts(F.col("len"), p)))).alias("cuts"))
    longer = longer.select("id", "len", F.explode(_remainders(F.col("text"), F.col("cuts"))).alias("rest")).select(
        "id", F.xxhash64("len", "rest").alias("key"))
    shorter = paired.filter((F.col("len") <= F.col("plen")) & is_short(F.col("len"), F.col("plen"))).withColumn("text", _vowels_last("text"))
    shorter = shorter.select("id", "plen", F.explode(_remainders(F.col("text"), cuts(F.col("len"), F.col("plen")))).alias("rest")).select(
        F.col("id").alias("probe_id"), F.xxhash64("plen", "rest").alias("key"))
    # Merge joins, since the tables joined here are far larger than Spark expects from that of the texts.
    found = [longer.join(shorter.hint("merge"), "key").select("id", "probe_id")]

    # Index side: each text with its own budget; probe side: each text once per partner length.
    index = sized.filter(F.exists(partners, lambda p: ~is_short(F.col("len"), p))).select(
        "id", F.col("text").alias("rest"), F.lit("").alias("group"), budget(F.col("len")).alias("tau"))
    probe = (
        paired.filter(~is_short(F.col("len"), F.col("plen")))
        .select(F.col("id").alias("probe_id"), F.col("text").alias("probe_rest"), F.lit("").alias("group"),
                F.col("plen").alias("rlen"), budget(F.col("plen")).alias("tau"),
                edits(F.col("len"), F.col("plen")).alias("edits"), (F.col("len") - F.col("plen")).alias("delta"))
    )
    key = ["group", "rlen", "seg_no", "seg"]
    for level in range(max_levels):
        k, start, size = _segments(F.length("rest"), F.col("tau"))
        iseg = (
            index.select("id", "rest", "group", "tau", F.length("rest").alias("rlen"),
                         F.explode(F.sequence(F.lit(0), k - 1)).alias("seg_no"))
            .withColumn("p", start(F.col("seg_no"))).withColumn("s", size(F.col("seg_no")))
            .withColumn("seg", F.substring("rest", F.col("p") + 1, F.col("s")))
        )
        pk, pstart, psize = _segments(F.col("rlen"), F.col("tau"))
        parts = (
            probe.select("probe_id", "probe_rest", "group", "rlen", "tau", "edits", "delta",
                         F.explode(F.sequence(F.lit(0), pk - 1)).alias("seg_no"))
            .withColumn("p", pstart(F.col("seg_no"))).withColumn("s", psize(F.col("seg_no")))
        )
        lo = F.greatest(F.lit(0), F.col("p") - F.floor((F.col("edits") - F.col("delta")) / 2)).cast("int")
        hi = F.least(F.length("probe_rest") - F.col("s"), F.col("p") + F.floor((F.col("edits") + F.col("delta")) / 2))
        pseg = (
            parts.withColumn("lo", lo).withColumn("hi", hi.cast("int")).filter(F.col("lo") <= F.col("hi"))
            .withColumn("q", F.explode(F.sequence("lo", "hi")))
            .withColumn("seg", F.substring("probe_rest", F.col("q") + 1, F.col("s")))
        )
        whole = iseg.select(*key, "id").join(pseg.select(*key, "probe_id").hint("merge"), key).select("id", "probe_id")
        if level == max_levels - 1:
            found.append(whole)
            break
        hot = (
            iseg.groupBy(*key).agg(F.count(F.lit(1)).alias("ni")).filter(F.col("ni") > F.lit(hot_group))
            .select(*key, F.lit(True).alias("hot"))
        )
        if hot.isEmpty():
            found.append(whole)
            break
        iseg = iseg.join(hot, key, "left")
        pseg = pseg.join(hot, key, "left")
        found.append(iseg.filter(F.col("hot").isNull()).select(*key, "id")
                     .join(pseg.filter(F.col("hot").isNull()).select(*key, "probe_id").hint("merge"), key).select("id", "probe_id"))
        sub_group = F.concat_ws("\u0001", "group", F.col("rlen").cast("string"), F.col("seg_no").cast("string"), "seg")
        index = iseg.filter(F.col("hot")).select(
            "id", _remove(F.col("rest"), F.col("p"), F.col("s")).alias("rest"), sub_group.alias("group"), "tau")
        probe = pseg.filter(F.col("hot")).select(
            "probe_id", _remove(F.col("probe_rest"), F.col("q"), F.col("s")).alias("probe_rest"),
            sub_group.alias("group"), (F.col("rlen") - F.col("s")).alias("rlen"), "tau", "edits", "delta")
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionByName(more)
    pairs = pairs.filter(F.col("id") != F.col("probe_id"))
    pairs = pairs.select(F.greatest("id", "probe_id").alias("a"), F.least("id", "probe_id").alias("b"))
    return pairs.repartition(_tasks(texts), "a", "b").distinct()


def similar_pairs(texts: DataFrame, threshold: float) -> DataFrame:
    """Verified (later ``a``, earlier ``b``) pairs with similarity at least ``threshold``."""
    cand = candidate_pairs(texts, threshold)
    t = texts.select("id", "text")
    joined = (
        cand.join(t.withColumnRenamed("id", "a").withColumnRenamed("text", "ta"), "a")
        .join(t.withColumnRenamed("id", "b").withColumnRenamed("text", "tb"), "b")
    )
    # Levenshtein distance never exceeds the insert-and-delete distance, so this
    # JVM-side check drops hopeless candidates before any Python runs.
    budget = F.floor(F.lit(1 - threshold) * (F.length("ta") + F.length("tb")) + F.lit(1e-9))
    close = joined.filter(F.levenshtein("ta", "tb") <= budget)
    return close.filter(_similarity("ta", "tb") >= F.lit(threshold)).select("a", "b")


def greedy_keep(ids: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, kept``: walk ids in order, keeping one unless an earlier kept id is linked to it.

    ``edges`` holds (later ``a``, earlier ``b``) links. Rounds of joins decide
    ids whose earlier neighbours are all decided; state is checkpointed into
    the shared folder between rounds so lineage stays short.
    """
    spark = ids.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/checkpoints")
    edges = edges.checkpoint()
    linked = edges.select(F.col("a").alias("id")).distinct()
    decided = ids.join(linked, "id", "left_anti").withColumn("kept", F.lit(True))
    pending = ids.join(linked, "id", "left_semi")
    while not pending.isEmpty():  # the earliest pending id can always be decided
        view = (
            edges.join(pending.select(F.col("id").alias("a")), "a", "left_semi")
            .join(decided.select(F.col("id").alias("b"), "kept"), "b", "left")
            .groupBy("a").agg(
                F.max(F.coalesce(F.col("kept").cast("int"), F.lit(0))).alias("any_kept"),
                F.count_if(F.col("kept").isNull()).alias("undecided"))
        )
        step = view.filter((F.col("any_kept") == 1) | (F.col("undecided") == 0)).select(
            F.col("a").alias("id"), (F.col("any_kept") == 0).alias("kept"))
        decided = decided.unionByName(step).checkpoint()
        pending = pending.join(step.select("id"), "id", "left_anti").checkpoint()
    return decided


def greedy_near_duplicates(df: DataFrame, id_col: str, text_col: str, threshold: float) -> DataFrame:
    """``df`` with ``is_duplicate``: the text repeats or nearly repeats an earlier kept text.

    ``id_col`` orders the rows and is unique; texts are compared as given.
    """
    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    firsts = rows.groupBy("text").agg(F.min("id").alias("id"))
    edges = similar_pairs(firsts, threshold)
    kept = greedy_keep(firsts.select("id"), edges)
    flagged = rows.join(kept, "id", "left").withColumn("is_duplicate", ~F.coalesce(F.col("kept"), F.lit(False)))
    return df.join(flagged.select(F.col("id").alias(id_col), "is_duplicate"), id_col)
