"""Learned decision lists over text statistics, applied as one Spark conditional expression.

Sequential covering grows a conjunction of thresholds that picks out low-quality documents, prunes it on
rows it has not seen, keeps it if it stays precise, removes what it covers and starts again.  Statistics,
histograms for the learner and the verdict are DataFrame expressions; only histograms of fixed size reach
the submitting process.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shared import shared_table

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
BINS = 32                       # quantiles of each class that propose thresholds, per statistic
MAX_RULES, MAX_CONDITIONS = 12, 4
LEAST_PRECISION = 0.95          # of a rule on rows held back from its growing
LEAST_SUPPORT = 5               # low-quality documents that a rule must find while growing

# What rules may test: shares of a document's words or characters, so that length alone doesn't decide.
FEATURES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "exclamation_share": "n_exclamations / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
}


def measure(docs: DataFrame) -> DataFrame:
    """doc_id and statistics of every whole text; null texts count as empty.

    n_words, word_chars (code points in words), n_symbols, n_exclamations, n_capitals (A-Z), n_lines (lines with
    a word), n_dup_lines (equal to an earlier one), n_repeat_words (words in a three-word window that the text
    has twice or more).  Words are separated by ASCII white space.
    """
    count = lambda letters: (F.length("text") - F.length(F.translate("text", letters, ""))).cast("long")
    lines = F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    words = F.split(F.btrim("text", F.lit(BLANKS)), "[\\x20\\x09-\\x0D]+")
    df = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", words.alias("words"), lines.alias("lines"), (F.length("text") - count(BLANKS)).alias("word_chars"),
        count(SYMBOLS).alias("n_symbols"), count("!").alias("n_exclamations"),
        count("ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("n_capitals"))
    df = df.select(
        "doc_id", "word_chars", "n_symbols", "n_exclamations", "n_capitals",
        F.when(F.col("word_chars") > 0, F.size("words")).otherwise(0).cast("long").alias("n_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr("""case when size(words) < 4 then array() else sort_array(transform(sequence(0, size(words) - 3),
                  i -> struct(xxhash64(words[i], words[i + 1], words[i + 2]) as h, i as at))) end""").alias("windows"))
    places = F.expr("""sort_array(transform(filter(transform(windows, (w, k) -> if(
        w.h = get(windows, k - 1).h or w.h = get(windows, k + 1).h, w.at, null)), p -> p is not null), p -> p))""")
    df = df.withColumn("repeats", places).drop("windows")
    covered = F.expr("""aggregate(repeats, struct(0L as n, -3 as last),
        (sum, at) -> struct(sum.n + least(3, at - sum.last) as n, at as last), sum -> sum.n)""")
    return df.withColumn("n_repeat_words", covered).drop("repeats")


@dataclass(frozen=True)
class Condition:
    """``feature`` at least, or below, a threshold."""

    feature: str
    at_least: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value >= self.threshold if self.at_least else value < self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.at_least else '<'} {self.threshold:.4g}"


def with_features(stats: DataFrame) -> DataFrame:
    """Add the columns of FEATURES."""
    return stats.withColumns({name: F.expr(share) for name, share in FEATURES.items()})


def every(conditions: list[Condition]) -> Column:
    return reduce(lambda a, b: a & b, [c.column() for c in conditions], F.lit(True))


def learn(labelled: DataFrame) -> list[list[Condition]]:
    """Rules, in order, that find rows with ``quality`` 0 among ``labelled`` (FEATURES, quality, held_back)."""
    steps = [k / BINS for k in range(BINS + 1)]
    found = labelled.groupBy("quality").agg(*[F.percentile_approx(f, steps, 10_000).alias(f) for f in FEATURES]).collect()
    if len(found) < 2:
        return []
    edges = {}
    for f in FEATURES:
        values = sorted({v for r in found for v in r[f]})
        edges[f] = sorted({*values, *[(a + b) / 2 for a, b in zip(values, values[1:])]})    # halfway leaves a margin
    place = lambda f: F.size(F.filter(F.lit(edges[f]), lambda e: e <= F.col(f)))
    rows = shared_table(labelled.select("quality", "held_back", *FEATURES, F.array(*[
        F.struct(F.lit(f).alias("feature"), place(f).alias("bin")) for f in FEATURES]).alias("bins")), "labelled")
    rules: list[list[Condition]] = []
    left = rows
    while len(rules) < MAX_RULES:
        rule = _prune(left.where("held_back"), _grow(left.where("not held_back"), edges))
        if not rule:
            break
        rules.append(rule)
        left = left.where(~every(rule))
    return rules


def _grow(rows: DataFrame, edges: dict[str, list[float]]) -> list[Condition]:
    """Add the condition with the most information gain until only low quality is covered."""
    rule: list[Condition] = []
    while len(rule) < MAX_CONDITIONS:
        counts: dict[str, dict[int, tuple[int, int]]] = {f: {} for f in edges}
        for r in (rows.where(every(rule)).select("quality", F.explode("bins").alias("b")).groupBy("b.feature", "b.bin")
                  .agg(F.count_if(F.col("quality") == 0).alias("bad"), F.count_if(F.col("quality") == 1).alias("good")).collect()):
            counts[r["feature"]][r["bin"]] = r["bad"], r["good"]
        bad, good = (sum(c[k] for c in next(iter(counts.values())).values()) for k in (0, 1))
        if bad < LEAST_SUPPORT or not good:
            break
        best, choice = 0.0, None
        for f, bins in counts.items():
            for k, edge in enumerate(edges[f], 1):
                above = [sum(c[j] for b, c in bins.items() if b >= k) for j in (0, 1)]
                for at_least, (b, g) in ((True, above), (False, (bad - above[0], good - above[1]))):
                    gain = b * (log2(b / (b + g)) - log2(bad / (bad + good))) if b >= LEAST_SUPPORT else 0
                    if gain > best + 1e-9:
                        best, choice = gain, Condition(f, at_least, edge)
        if choice is None:
            break
        rule.append(choice)
    return rule


def _prune(rows: DataFrame, rule: list[Condition]) -> list[Condition]:
    """The opening part of ``rule`` that does best on unseen rows; nothing if none is precise."""
    if not rule:
        return []
    found = rows.agg(*[F.count_if(every(rule[:k]) & (F.col("quality") == q)) for k in range(1, len(rule) + 1) for q in (0, 1)]).first()
    worth = [(b / (b + g), b, k) for k, (b, g) in enumerate(zip(found[::2], found[1::2], strict=True), 1) if b]
    good = [(b, -k) for share, b, k in worth if share >= LEAST_PRECISION]
    return rule[:-max(good)[1]] if good else []


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics, ``base_failed``, ``rule`` and ``kept`` for every document.

    ``labels`` (doc_id, quality) marks good documents 1 and bad ones 0; other values and unlabelled documents teach
    nothing.  ``base_failed``: under 50 words, or over half of the words repeat.  ``rule`` is the first learned
    rule that fits, as text; a document is kept if neither speaks against it.  Without labels only the base
    counts.  Null texts count as empty and fail.  Other columns are left out.
    """
    stats = shared_table(measure(docs), "statistics")
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    stats = stats.withColumn("base_failed", failed)
    taught = labels.where("quality in (0, 1)").select("doc_id", "quality")
    rules = learn(with_features(stats.where(~F.col("base_failed"))).join(taught, "doc_id").select(
        "quality", *FEATURES, (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("held_back")))
    name = F.lit(None).cast("string")
    for rule in reversed(rules):
        name = F.when(every(rule), " and ".join(map(str, rule))).otherwise(name)
    return (with_features(stats).withColumn("rule", name).drop(*FEATURES)
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))
