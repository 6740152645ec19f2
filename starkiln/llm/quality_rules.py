"""Quality rules whose cutoffs come with a guarantee on how many good documents they reject. Built-in functions only.

Each rule rejects documents in which some share, such as that of symbols, is above a cutoff. Cutoffs are certified on
labelled documents by exact binomial tests (Angelopoulos et al., "Learn then Test", 2021). The allowed rate of false
rejections is divided among the rules, and the allowed chance of error among all rules and strata (Bonferroni). A rule's
own cutoffs are nested and so form a fixed test sequence, which needs no further correction.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starkiln.llm.documents import with_pushdown_barrier, mean_labels, text_or_empty
from starkiln.operators.joins import lookup_join
from starkiln.sources.scratch import stage

MAX_FALSE_REJECTION = 0.05
ERROR_PROBABILITY = 0.05

# The base rules, which hold whatever the labels say.
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# Each calibrated rule's share, as its part and its whole.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}

# Cutoffs are multiples of one part in this many.
GRID_STEPS = 200

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WINDOW_WORDS = 5

# Beyond this many standard deviations, and as many counts, a binomial has less mass than a double can add to 1.
_TAIL = 30


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    label: str = "quality",
    max_false_rejection: float = MAX_FALSE_REJECTION,
    error_probability: float = ERROR_PROBABILITY,
) -> DataFrame:
    """For each row of ``docs``: its ``text_measures``, the calibrated ``failed_rules``, and whether it is ``kept``.

    ``labels`` marks documents good (1) or bad (0) by doc_id. If they are a random sample, then except with
    ``error_probability`` the rules reject, in every stratum, at most ``max_false_rejection`` of the good documents
    that pass the base rules. Where too few labels prove that, only the base rules apply.

    Null is a stratum of its own. Null labels are ignored, and labels that tie count as good. A share equal to its
    cutoff passes. Null and empty texts fail the base rules. Null ids and repeated rows stay; other columns are ignored.
    Texts of any length are measured whole, and an empty table stays empty.
    """
    measured = stage(compute_text_metrics(docs, stratum))
    labelled = lookup_join(
        measured.filter(~F.col("base_failed")),
        stage(mean_labels(labels, label)),
        "doc_id",
        "inner",
    )
    cutoffs = calibrate_cutoffs(
        labelled.distinct(), max_false_rejection, error_probability
    )
    by_rule = F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias(
        "cutoffs"
    )
    by_stratum = stage(cutoffs.groupBy(F.struct("stratum").alias("group")).agg(by_rule))

    failures = [
        F.when(_quantized_ratio(rule) > F.col("cutoffs")[rule], F.lit(rule))
        for rule in RULES
    ]
    return (
        lookup_join(
            measured.withColumn("group", F.struct("stratum")), by_stratum, "group"
        )
        .select(
            *measured.columns, F.array_compact(F.array(*failures)).alias("failed_rules")
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )


def compute_text_metrics(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """For each row, without a shuffle: doc_id, ``stratum``, the counts that the rules read, and ``base_failed``.

    Words are parted by ASCII white space, and only lines with a word count. ``n_dup_lines`` are equal to an earlier
    line. ``n_repeat_words`` lie in a window of five words that occurs at least twice.
    """
    text = text_or_empty()
    parts = docs.select(
        "doc_id",
        F.col(stratum).alias("stratum"),
        F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)).alias(
            "lines"
        ),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_capitals"),
    )
    width = F.lit(_WINDOW_WORDS)
    fresh_words = F.transform(
        "repeats", lambda start, at: F.least(F.get("repeats", at + 1) - start, width)
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.col("n_symbols"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.aggregate(
            fresh_words, F.lit(0), lambda total, each: total + each
        ),
        "n_lines": F.size("lines"),
        "n_capitals": F.col("n_capitals"),
    }
    columns = [count.cast("long").alias(name) for name, count in counts.items()]
    repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    measured = with_pushdown_barrier(
        _with_repeated_ngrams(parts).select("doc_id", "stratum", *columns)
    )
    return measured.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | repetitive
    )


def calibrate_cutoffs(
    labelled: DataFrame, max_false_rejection: float, error_probability: float
) -> DataFrame:
    """A ``cutoff``, in parts of ``GRID``, for each ``stratum`` and ``rule``, from text measures with a ``label``.

    Of the certified cutoffs, those that reject the most bad documents net of good ones are best, and the middle one is
    taken. If none gains anything the cutoff is ``GRID``, which rejects nothing.
    """
    levels = F.create_map(
        *[each for rule in RULES for each in (F.lit(rule), _quantized_ratio(rule))]
    )
    good = F.col("label") >= 0.5
    histogram = stage(
        labelled.select("stratum", "label", F.explode(levels).alias("rule", "level"))
        .groupBy("stratum", "rule", "level")
        .agg(F.count_if(good).alias("good"), F.count_if(~good).alias("bad"))
    )
    tests = max(histogram.select("stratum", "rule").distinct().count(), 1)
    rejected = (F.col("level") > F.col("cutoff")).cast("int")
    outcomes = stage(
        histogram.withColumn(
            "cutoff", F.explode(F.sequence(F.lit(0), F.lit(GRID_STEPS)))
        )
        .groupBy("stratum", "rule", "cutoff")
        .agg(
            F.sum("good").alias("trials"),
            F.sum(rejected * F.col("good")).alias("false_rejections"),
            F.sum(rejected * (F.col("bad") - F.col("good"))).alias("gain"),
        )
    )
    sizes = outcomes.select("trials").distinct()
    limits = stage(
        binomial_limits(
            sizes, max_false_rejection / len(RULES), error_probability / tests
        )
    )
    useful = (F.col("false_rejections") <= F.col("limit")) & (F.col("gain") > 0)
    return (
        lookup_join(outcomes, limits, "trials")
        .filter(useful | (F.col("cutoff") == GRID_STEPS))
        .groupBy("stratum", "rule", "gain")
        .agg(F.sort_array(F.collect_list("cutoff")).alias("tied"))
        .groupBy("stratum", "rule")
        .agg(F.max_by(F.expr("tied[size(tied) div 2]"), "gain").alias("cutoff"))
    )


def binomial_limits(sizes: DataFrame, rate: float, significance: float) -> DataFrame:
    """For each number of ``trials``, the greatest ``limit`` with P(Binomial(trials, rate) <= limit) <= significance.

    Sizes for which even 0 is too likely have no row. Each term follows from the one before, and only terms that a
    double can tell from zero are summed, so the work grows with the square root of the trials.
    """
    if not 0 < rate < 1:
        raise ValueError("a rate must lie between 0 and 1")
    trials, count = F.col("trials"), F.col("count")
    reach = _TAIL * (F.sqrt(trials * rate * (1 - rate)) + 1)
    lowest = F.floor(trials * rate - reach)
    highest = F.ceil(trials * rate + reach)
    counts = F.sequence(F.greatest(lowest, F.lit(0)), F.least(highest, trials))
    log_step = F.when(
        count > 0, F.log((trials - count + 1) / count) + math.log(rate / (1 - rate))
    ).otherwise(0.0)
    whole = Window.partitionBy("trials")
    so_far = whole.orderBy("count").rowsBetween(Window.unboundedPreceding, 0)
    return (
        sizes.select("trials", F.explode(counts).alias("count"))
        .withColumn("log_mass", F.sum(log_step).over(so_far))
        .withColumn("mass", F.exp(F.col("log_mass") - F.max("log_mass").over(whole)))
        .withColumn("p_value", F.sum("mass").over(so_far) / F.sum("mass").over(whole))
        .filter(F.col("p_value") <= significance)
        .groupBy("trials")
        .agg(F.max("count").alias("limit"))
    )


def _quantized_ratio(rule: str) -> Column:
    """A rule's share in parts of ``GRID``, rounded up; null if its whole is 0."""
    part, whole = RULES[rule]
    return F.ceil(F.try_divide(GRID_STEPS * F.col(part), F.col(whole)))


def _with_repeated_ngrams(parts: DataFrame) -> DataFrame:
    """Add the sorted starts of the repeated windows of ``words`` as ``repeats``.

    Hashes prove that most texts have none. The windows of the others are spelled out and sorted, so that twins meet.
    """

    def window(first_word: Column, start: Column) -> list[Column]:
        return [
            first_word,
            *(F.get("words", start + offset) for offset in range(1, _WINDOW_WORDS)),
        ]

    def spelled_out(first_word: Column, start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *window(first_word, start)).alias("text"),
            start.alias("start"),
        )

    def has_twin(entry: Column, at: Column) -> Column:
        return (entry["text"] == F.get("sorted", at - 1)["text"]) | (
            entry["text"] == F.get("sorted", at + 1)["text"]
        )

    first_words = F.slice(
        "words", 1, F.greatest(F.size("words") - (_WINDOW_WORDS - 1), F.lit(0))
    )
    any_twins = F.size(F.array_distinct("hashes")) < F.size("hashes")
    windows = F.when(any_twins, F.transform(first_words, spelled_out)).otherwise(
        F.array()
    )
    return (
        parts.withColumn(
            "hashes",
            F.transform(
                first_words, lambda word, start: F.xxhash64(*window(word, start))
            ),
        )
        .withColumn("sorted", F.sort_array(windows))
        .withColumn("repeats", F.sort_array(F.filter("sorted", has_twin)["start"]))
    )
