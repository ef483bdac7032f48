"""Column expressions over text spans: structs with a `start` and an exclusive `end`, in code points."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterforge.functions.expressions import evaluate_once


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the inclusive prefix scan of an array: each element combined with all preceding elements.

    Appending to an accumulator would copy it for every element; doubling the stride takes log2(n) passes.
    """

    def apply_scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)

        def combine_at_stride(value: Column, index: Column) -> Column:
            return F.when(index < stride, value).otherwise(
                combine(acc[index - stride], value)
            )

        return F.transform(acc, combine_at_stride)

    def scan(elements: Column) -> Column:
        last_step = F.log2(F.greatest(F.size(elements), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), elements, apply_scan_step)

    return evaluate_once(values, scan)


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each span of the text with `replacement`. Spans must be sorted; overlapping ones are merged."""

    def rebuild_text(inputs: Column) -> Column:
        characters = inputs["characters"]
        gap_starts = inputs["resumes"]

        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def render_gap_and_mask(start: Column, index: Column) -> Column:
            return F.when(
                (index == 0) | (start > gap_starts[index]),
                F.concat(slice_text(gap_starts[index], start), mask),
            )

        tail = slice_text(F.element_at(gap_starts, -1), F.size(characters))
        return F.concat(
            F.array_join(F.transform(inputs["starts"], render_gap_and_mask), ""), tail
        )

    def replace(span_array: Column) -> Column:
        inputs = F.struct(
            F.split(text, "").alias("characters"),
            span_array["start"].alias("starts"),
            F.array_prepend(prefix_scan(span_array["end"], F.greatest), 0).alias(
                "resumes"
            ),
        )
        return F.when(
            F.size(span_array) > 0, evaluate_once(inputs, rebuild_text)
        ).otherwise(text)

    mask = F.lit(replacement)
    return evaluate_once(spans, replace)
