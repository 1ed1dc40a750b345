"""Column expressions over per-document arrays, all roughly linear in document length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, avoiding re-evaluation per array element."""
    return F.transform(F.array(value), body)[0]


def digest(text: Column) -> Column:
    """Return SHA-256 truncated to 128 bits. Collisions are negligible for any realistic corpus."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def total_span_bytes(spans: Column) -> Column:
    """Sum the lengths of ``spans``, an array of structs with ``start`` and ``stop`` fields."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, span: acc + span.stop - span.start
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Return the UTF-8 bytes of ``text`` with ``spans`` removed.

    ``spans`` must be a materialized array of sorted, disjoint byte spans.
    """

    def concat_gaps(data: Column) -> Column:
        def get_gap_before(index: Column) -> Column:
            start = F.zeroifnull(F.get(spans, index - 1).stop)
            stop = F.coalesce(F.get(spans, index).start, F.length(data))
            return F.substring(data, start + 1, stop - start).cast("string")

        return F.array_join(
            F.transform(F.sequence(F.lit(0), F.size(spans)), get_gap_before), ""
        )

    return let(text.cast("binary"), concat_gaps).cast("binary")
