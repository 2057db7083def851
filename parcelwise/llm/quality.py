"""Quality rules whose cutoffs are chosen with a guaranteed rate of false rejections.

Every document gets a few shares that grow with junk (symbols, marks, capitals,
repeated lines and words). For each stratum and share, candidate cutoffs are tested on
labelled documents: a cutoff is certified only if the exact binomial tail rules out
that it rejects more than the allowed part of good documents, at a confidence corrected
for the number of tests. Where no cutoff can be certified the rule rejects nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelwise.llm.common import WORD, bind, matches, stored, whole_text

WINDOW = 8  # words
RULES = ("symbol_share", "mark_share", "capital_share", "dup_line_share", "repeat_share")
STEPS = 50  # cutoffs are multiples of 1/50


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in a run of `window` words that the text holds twice or more.

    Hashes of the runs only screen for repeats; texts that have some are counted on the
    runs themselves.
    """
    starts = F.sequence(F.lit(1), F.size(words) - (window - 1))
    hashed = bind(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.transform(
        starts, lambda i: F.xxhash64(*[F.element_at(h, i + k) for k in range(window)])))
    runs = F.array_sort(F.transform(starts, lambda i: F.struct(
        F.array_join(F.slice(words, i, window), " ").alias("run"), i.alias("at"))))
    repeated = bind(runs, lambda r: F.array_sort(F.transform(F.filter(r, lambda x, i: F.coalesce(
        (F.get(r, i - 1)["run"] == x["run"]), F.lit(False)) | F.coalesce(
        (F.get(r, i + 1)["run"] == x["run"]), F.lit(False))), lambda x: x["at"])))
    covered = bind(repeated, lambda at: F.aggregate(
        F.transform(at, lambda x, i: F.least(F.lit(window), F.coalesce(F.get(at, i + 1) - x, F.lit(window)))),
        F.lit(0), lambda total, x: total + x))
    return F.when(F.size(words) < window, 0).otherwise(
        F.when(bind(hashed, lambda h: F.size(F.array_distinct(h)) == F.size(h)), 0).otherwise(covered)).cast("long")


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  stratum_col: str = "lang") -> DataFrame:
    """Counts per document and the shares that the rules test; a null text has no words."""
    lines = bind(F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)), lambda x: F.struct(
        F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup")))
    words = bind(matches(F.col("text"), WORD), lambda w: F.struct(
        F.size(w).alias("n"), repeated_words(w).alias("repeated")))

    def kept_chars(outside: str) -> Column:
        return F.length(F.regexp_replace("text", outside, "")).cast("long")

    counted = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(stratum_col), F.lit("")).alias("stratum"),
                          whole_text(text_col).alias("text")) \
        .select("id", "stratum", words.alias("words"), lines.alias("lines"),
                kept_chars(r"[\x20\x09-\x0D]+").alias("word_chars"),
                kept_chars(r"[^#*$%&|<>]+").alias("n_symbols"),
                kept_chars(r"[\p{L}\p{M}\p{N}\s.,]+").alias("marks"), kept_chars(r"[^\p{Lu}]+").alias("capitals"))

    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.least(F.lit(1.0), F.expr(f"try_divide({part}, {whole})")), F.lit(0.0))

    return counted.select(
        "id", "stratum", F.col("words.n").cast("long").alias("n_words"), "word_chars", "n_symbols",
        F.col("lines.dup").cast("long").alias("n_dup_lines"), F.col("words.repeated").alias("n_repeat_words"),
        share("n_symbols", "word_chars").alias("symbol_share"), share("marks", "word_chars").alias("mark_share"),
        share("capitals", "word_chars").alias("capital_share"), share("lines.dup", "lines.n").alias("dup_line_share"),
        share("words.repeated", "words.n").alias("repeat_share"))


def binomial_tail(rejected: Column, n: Column, rate: float) -> Column:
    """Log of the chance of at most `rejected` of `n` at a true rate of `rate`, summed term by term."""
    odds = rate / (1 - rate)
    start = F.struct((n * F.log(F.lit(1 - rate))).alias("term"), (n * F.log(F.lit(1 - rate))).alias("total"))

    def add(acc: Column, i: Column) -> Column:
        term = acc["term"] + F.log((n - i + 1) / i * F.lit(odds))
        high, low = F.greatest(acc["total"], term), F.least(acc["total"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    terms = F.when(rejected > 0, F.sequence(F.lit(1).cast("long"), rejected)).otherwise(F.array().cast("array<bigint>"))
    return F.aggregate(terms, start, add, lambda acc: acc["total"])


def certified_cutoffs(measures: DataFrame, labels: DataFrame, max_false_rejection: float = 0.05,
                      error: float = 0.05, id_col: str = "doc_id", label_col: str = "quality") -> DataFrame:
    """Per stratum, the cutoff of each rule in steps of 1/50 (null: none certified).

    A share at or above its cutoff rejects. With probability 1 - `error`, no stratum loses more than `max_false_rejection` of its
    good documents. The allowance is split evenly over the rules, and `error` over all
    tests. Of the certified cutoffs the one that removes most junk for the good documents
    it costs is taken, the highest on a tie.
    """
    judged = measures.join(labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("good")), "id") \
        .where(F.col("good").isNotNull())
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.floor(F.col(r) * STEPS).cast("int").alias("step"))
                                for r in RULES])).alias("r")
    steps = judged.select("stratum", "good", rules).groupBy("stratum", "r.rule", "r.step").agg(
        F.sum(F.when(F.col("good") == 1, 1).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("good") == 0, 1).otherwise(0)).alias("junk"))
    rule = Window.partitionBy("stratum", "rule")
    above = rule.orderBy(F.desc("step"))
    strata = measures.select("stratum").distinct().agg(F.count("*").alias("n")).first()["n"]
    log_error = F.log(F.lit(error / max(1, strata * len(RULES) * STEPS)))
    allowed = max_false_rejection / len(RULES)
    tested = steps.select("stratum", "rule", "step", F.sum("good").over(above).alias("rejected"),
                          F.sum("junk").over(above).alias("removed"), F.sum("good").over(rule).alias("n")) \
        .where((F.col("step") > 0) & (F.col("rejected") <= allowed * F.col("n")))
    certified = tested.where(binomial_tail(F.col("rejected"), F.col("n"), allowed) <= log_error)
    worth = F.struct(F.col("removed") - 10 * F.col("rejected"), F.col("step"))
    best = certified.where(F.col("removed") > 10 * F.col("rejected")).groupBy("stratum", "rule") \
        .agg(F.max_by("step", worth).alias("cutoff"))
    return best.groupBy("stratum").pivot("rule", list(RULES)).agg(F.first("cutoff")) \
        .withColumnsRenamed({r: f"{r}_cutoff" for r in RULES})


def quality_verdicts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     stratum_col: str = "lang", min_words: int = 20, max_repeat_percent: int = 30,
                     max_false_rejection: float = 0.05) -> DataFrame:
    """One row per document with its counts, `base_failed` and `kept`.

    A document fails the base rules with fewer than `min_words` words, or with more than
    `max_repeat_percent` of its words in repeated runs. The others are kept unless a share
    reaches the certified cutoff of their stratum; documents without a stratum form one of
    their own. Rows repeated in `docs` are judged alike; other columns are not read.
    """
    measures = stored(text_measures(docs, id_col, text_col, stratum_col), "quality")
    cutoffs = certified_cutoffs(measures, labels, max_false_rejection, id_col=id_col)
    failed = (F.col("n_words") < min_words) | \
        (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    rejected = reduce(lambda a, b: a | b, [
        F.coalesce(F.floor(F.col(r) * STEPS) >= F.col(f"{r}_cutoff"), F.lit(False)) for r in RULES])
    return measures.join(cutoffs, "stratum", "left").select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~rejected).alias("kept"), *RULES)
