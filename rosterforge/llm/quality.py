"""Apply quality rules as a short-circuit cascade of native Spark expressions.

A single job on a sample profiles each rule's cost and which documents it rejects. The rules are then ordered
by rejections per unit cost, and evaluation stops at the first rule that rejects a document. Rule order affects
performance, never which documents are kept.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterforge.functions.expressions import evaluate_once
from rosterforge.llm.batches import text_or_empty

SAMPLE_ROWS = 2_000

# In Spark regexes, `\s` matches exactly the ASCII whitespace characters.
_WORD = r"\S+"


def _regex_counter(pattern: str) -> Callable[[Column], Column]:
    return lambda text: F.regexp_count(text, F.lit(pattern))


def _count_word_chars(text: Column) -> Column:
    return F.length(F.regexp_replace(F.replace(text, F.lit(" ")), r"\s", ""))


def _count_non_alpha_words(text: Column) -> Column:
    return F.regexp_count(
        F.concat(F.lit(" "), text), F.lit(r"\s(?!\p{L})[^\s\p{L}]++(?!\S)")
    )


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(text: Column) -> Column:
    """Count words in repeated trigrams. Sorting makes duplicates adjacent, so this is O(n log n) in word count."""

    def build_trigrams(words: Column) -> Column:
        first_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
        return F.transform(
            first_words,
            lambda word, i: F.concat_ws(" ", word, words[i + 1], words[i + 2]),
        )

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def has_duplicate(entry: Column, i: Column) -> Column:
            prev_entry = F.get(sorted_trigrams, i - 1)
            next_entry = F.get(sorted_trigrams, i + 1)
            return (entry["window"] == prev_entry["window"]) | (
                entry["window"] == next_entry["window"]
            )

        spans = F.transform(
            F.filter(sorted_trigrams, has_duplicate)["start"],
            lambda i: F.array(i, i + 1, i + 2),
        )
        return F.size(F.array_distinct(F.flatten(spans)))

    def count_from_trigrams(trigrams: Column) -> Column:
        indexed = F.transform(
            trigrams,
            lambda trigram, i: F.struct(trigram.alias("window"), i.alias("start")),
        )
        return F.when(_count_duplicates(trigrams) == 0, 0).otherwise(
            evaluate_once(F.sort_array(indexed), count_covered_words)
        )

    return evaluate_once(
        evaluate_once(F.regexp_extract_all(text, F.lit(_WORD), 0), build_trigrams),
        count_from_trigrams,
    )


METRICS: Mapping[str, Callable[[Column], Column]] = {
    # The number of words (split on ASCII whitespace) and their total length in code points.
    "n_words": _regex_counter(_WORD),
    "word_chars": _count_word_chars,
    "n_symbols": _regex_counter("[#*$%&|<>]"),
    # The number of non-blank lines, and how many of them duplicate an earlier line.
    "n_lines": lambda text: F.size(_non_blank_lines(text)),
    "n_dup_lines": lambda text: evaluate_once(
        _non_blank_lines(text), _count_duplicates
    ),
    # The number of words covered by a trigram that occurs more than once in the text.
    "n_repeat_words": _count_repeated_words,
    "n_shouted_words": _regex_counter(r"\p{Lu}\p{Lu}\S*"),
    "n_letterless_words": _count_non_alpha_words,
}


class TextMetrics(dict):
    """A text's `METRICS` by name. Metrics that are not precomputed are evaluated only where a rule uses them."""

    def __init__(self, text: Column, precomputed: Mapping[str, Column]):
        super().__init__(precomputed)
        self.text = text

    def __missing__(self, name: str) -> Column:
        return METRICS[name](self.text).cast("long")


@dataclass(frozen=True)
class Rule:
    """A named predicate for rejecting documents. A null result does not reject."""

    name: str
    rejects: Callable[[TextMetrics], Column]


def _has_repeated_lines(measures: TextMetrics) -> Column:
    return evaluate_once(
        measures["n_dup_lines"],
        lambda n_dups: (n_dups > 2) & (100 * n_dups > 30 * measures["n_lines"]),
    )


def _has_abnormal_word_length(measures: TextMetrics) -> Column:
    return evaluate_once(
        measures["word_chars"],
        lambda n_chars: ~F.try_divide(n_chars, measures["n_words"]).between(3, 10),
    )


TOO_SHORT = Rule("too_short", lambda m: m["n_words"] < 50)
REPEATED_PHRASES = Rule(
    "repeated_phrases", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]
)
# The thresholds mostly follow those published for the Gopher corpus (Rae et al., 2021).
DEFAULT_RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    Rule("repeated_lines", _has_repeated_lines),
    Rule("odd_word_length", _has_abnormal_word_length),
    Rule("many_symbols", lambda m: 100 * m["n_symbols"] > 10 * m["n_words"]),
    Rule("few_letters", lambda m: 100 * m["n_letterless_words"] > 20 * m["n_words"]),
    Rule("shouting", lambda m: 100 * m["n_shouted_words"] > 50 * m["n_words"]),
)


@dataclass(frozen=True)
class CascadeStep:
    """A rule in the cascade, with its cost per document and its rejection rate among documents that reach it."""

    rule: Rule
    nanoseconds: float
    selectivity: float


def plan_cascade(
    documents: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> list[CascadeStep]:
    """Order the rules by profiling them on about `sample_rows` documents.

    Each step greedily picks the rule with the most rejections per unit cost among the documents that passed
    the earlier rules, so redundant rules run later. Ties go to the cheaper rule. With an empty sample, the
    given order is preserved.
    """
    outcome_counts, costs = _profile_rules(documents, rules, sample_rows)
    steps, remaining = [], list(range(len(rules)))
    while remaining:
        rejections = {
            i: sum(outcome_counts[outcome] for outcome in outcome_counts if outcome[i])
            for i in remaining
        }
        best = max(remaining, key=lambda i: (rejections[i] / costs[i], -costs[i]))
        steps.append(
            CascadeStep(
                rules[best],
                costs[best],
                rejections[best] / max(outcome_counts.total(), 1),
            )
        )
        outcome_counts = Counter(
            {
                outcome: count
                for outcome, count in outcome_counts.items()
                if not outcome[best]
            }
        )
        remaining.remove(best)
    return steps


def apply_quality_rules(
    documents: DataFrame,
    cascade: Sequence[CascadeStep],
    metric_names: Sequence[str] = (),
) -> DataFrame:
    """Add `kept` and `rejected_by` (the first rule in the cascade that rejects the text, or null).

    The `METRICS` listed in `metric_names` are added to every row and reused by the rules. Existing columns
    with the same names are replaced. Each row is evaluated independently on its full text; all metrics are 0
    for null or empty text.
    """
    measures = TextMetrics(text_or_empty(), {})
    with_metrics = documents.withColumns(
        {name: measures[name] for name in metric_names}
    )
    evaluated = with_metrics.withColumn(
        "rejected_by", _first_rejection(cascade, metric_names)
    )
    return evaluated.withColumn("kept", F.isnull("rejected_by"))


def drop_low_quality(
    documents: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Return the rows that pass every rule, with columns unchanged. The default rules drop null and empty text."""
    return documents.filter(
        F.isnull(_first_rejection(plan_cascade(documents, rules), ()))
    )


def _first_rejection(
    cascade: Sequence[CascadeStep], precomputed: Sequence[str]
) -> Column:
    def build_case_when(measures: TextMetrics) -> Column:
        case = F.when(F.lit(False), "")
        for step in cascade:
            case = case.when(step.rule.rejects(measures), step.rule.name)
        return case

    return _with_metrics(build_case_when, precomputed)


def _with_metrics(
    build_expr: Callable[[TextMetrics], Column], precomputed: Sequence[str] = ()
) -> Column:
    """Apply `build_expr` to the text metrics, counting words once up front as nearly every rule needs the count.

    Inside the lambda, Spark also evaluates strictly in order and does not hoist subexpressions out of branches.
    """
    measures = TextMetrics(text_or_empty(), {name: F.col(name) for name in precomputed})
    return evaluate_once(
        measures["n_words"],
        lambda n_words: build_expr(
            TextMetrics(measures.text, {**measures, "n_words": n_words})
        ),
    )


def _profile_rules(
    documents: DataFrame, rules: Sequence[Rule], sample_rows: int
) -> tuple[Counter, list[float]]:
    """Return sample counts for each combination of rule results, and each rule's mean cost in nanoseconds."""

    def build_trace(measures: TextMetrics) -> Column:
        """Interleave executor timestamps with rule results, so that timings exclude scheduling delay."""
        timestamp = F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast(
            "long"
        )
        results = (rule.rejects(measures).cast("long") for rule in rules)
        return F.array(
            timestamp, *(entry for result in results for entry in (result, timestamp))
        )

    sample = documents.sample(min(1.0, sample_rows / max(documents.count(), 1)), seed=0)
    traces = sample.select(
        F.explode(F.array(_with_metrics(build_trace))).alias("trace")
    )
    trace_col = F.col("trace")
    result_indices = range(1, 2 * len(rules), 2)
    duration_sums = F.array(
        *(F.sum(trace_col[i + 1] - trace_col[i - 1]) for i in result_indices)
    )
    groups = (
        traces.groupBy(F.array(*(trace_col[i] for i in result_indices)))
        .agg(F.count("*"), duration_sums)
        .collect()
    )
    outcome_counts = Counter({tuple(outcome): count for outcome, count, _ in groups})
    elapsed_ns = [
        sum(durations[i] for _, _, durations in groups) for i in range(len(rules))
    ]
    return outcome_counts, [
        max(total, 1) / max(outcome_counts.total(), 1) for total in elapsed_ns
    ]
