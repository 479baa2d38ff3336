"""Positions of pattern matches in a text, with DataFrame functions alone.

Spark returns the matches of a pattern but not where they are.  Splitting the
text by the same pattern gives what lies between them, so the start of a match
is the total length of all that comes before it.  Positions count code points
from zero; ends are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 64


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def once(value: Column) -> Column:
    """``value`` as a select item that filters pushed below later steps cannot repeat."""
    return F.explode(F.array(value))


def running_totals(numbers: Column) -> Column:
    """For each element of an INT array the sum of all elements before it.

    Sums of blocks come first, so no element adds up the whole array before it.
    """
    def total(part: Column) -> Column:
        return F.aggregate(part, F.lit(0), lambda a, b: a + b)

    def with_blocks(blocks: Column) -> Column:
        return F.transform(numbers, lambda _, i: total(F.slice(blocks, F.lit(1), F.floor(i / _BLOCK).cast("int")))
                           + total(F.slice(numbers, F.floor(i / _BLOCK).cast("int") * _BLOCK + 1, i % _BLOCK)))

    starts = F.sequence(F.lit(0), F.size(numbers), F.lit(_BLOCK))
    return let(F.transform(starts, lambda i: total(F.slice(numbers, i + 1, F.lit(_BLOCK)))), with_blocks)


def match_spans(text: Column, pattern: str, mark: str = "") -> Column:
    """Array of struct(start, end, value) for the leftmost non-overlapping matches of ``pattern``.

    ``mark`` is a character that every match holds; texts without it are not searched.
    """
    def located(matches: Column) -> Column:
        def between(gaps: Column) -> Column:
            steps = F.transform(matches, lambda m, i: F.length(F.element_at(gaps, i + 1)) + F.length(m))
            ends = let(steps, lambda s: F.transform(running_totals(s), lambda before, i: before + F.element_at(s, i + 1)))
            return F.zip_with(ends, matches, lambda end, m: F.struct((end - F.length(m)).alias("start"), end.alias("end"), m.alias("value")))

        none = F.expr("cast(array() as array<struct<start:int,end:int,value:string>>)")
        return F.when(F.size(matches) > 0, let(F.split(text, pattern, -1), between)).otherwise(none)

    return let(F.when(F.contains(text, F.lit(mark)), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))), located)
