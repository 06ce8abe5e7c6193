"""Loading loose text columns into a declared schema, with a reason for every value that does not fit.

A list of :class:`Field` declares the table: which columns may hold each field, how its
text is read, what a missing value becomes and which reason a row gets. The whole list
becomes two projections, one that finds each field's text and one that reads it, so a
table is loaded in a single scan and no cell can stop the load: readers give null for text that they can't read.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from niaga.functions.text import blank_to_null, col_of
from niaga.sources.run_store import Run


@dataclass(frozen=True)
class Field:
    """One declared column.

    ``sources`` are the columns that may hold it, the first with a text wins; with
    ``joined_by`` all their texts are joined. ``recode`` replaces whole texts, compared in lower case.
    ``read`` turns the text into the value, null if unreadable. ``missing``, ``bad`` and ``too_long``
    name the reason for a row without the text, with an unreadable one, or with one of
    more than ``longest`` characters; without a name it is no reason.
    """

    name: str
    type: str = "string"
    sources: Sequence[str] = ()
    joined_by: str | None = None
    recode: Mapping[str, str] = field(default_factory=dict)
    read: Callable[[Column], Column] | None = None
    default: object = None
    missing: str | None = None
    bad: str | None = None
    longest: int | None = None
    too_long: str | None = None

    def text(self, clean: Callable[[str], Column]) -> Column:
        texts = [clean(c) for c in self.sources or [self.name]]
        text = F.coalesce(*texts) if self.joined_by is None else F.array_join(F.array_compact(F.array(*texts)), self.joined_by)
        if self.joined_by is not None:
            text = F.when(text != "", text)
        if self.recode:
            words = F.create_map(*[F.lit(x) for pair in self.recode.items() for x in pair])
            text = F.coalesce(words[F.lower(text)], text)
        return text.alias(self.name)

    def value(self) -> Column:
        text = col_of(self.name)
        value = (self.read(text) if self.read else text).try_cast(self.type)
        if self.default is not None:
            value = F.when(text.isNull(), F.lit(self.default).cast(self.type)).otherwise(value)
        return value.alias(self.name)

    def reasons(self) -> list[Column]:
        """Reasons of this field, from its ``text`` and its ``value``."""
        text, value = F.col("text")[self.name], F.col("value")[self.name]
        found = [(self.missing, text.isNull()), (self.bad, text.isNotNull() & value.isNull()),
                 (self.too_long, F.length(text) > (self.longest or 0))]
        return [F.when(wrong, F.lit(reason)) for reason, wrong in found if reason]


def load_records(rows: DataFrame, fields: Sequence[Field], keys: Sequence[str] = (), clean: Callable[[str], Column] = blank_to_null,
                 skip_without: Sequence[str] = ()) -> DataFrame:
    """``keys``, the declared fields and ``reasons``, joined by ';' in the order of the fields, empty for a row that fits.

    ``clean`` trims a cell and gives null for a missing one. Rows in which all columns of ``skip_without`` are missing are left out.
    """
    if skip_without:
        rows = rows.filter(F.coalesce(*[clean(c) for c in skip_without]).isNotNull())
    texts = rows.select(*keys, *[f.text(clean) for f in fields])
    # A one-element inline keeps later filters above the readers, which would else run once more for each filter.
    read = texts.select(*keys, F.inline(F.array(F.struct(
        F.struct(*[f.name for f in fields]).alias("text"), F.struct(*[f.value() for f in fields]).alias("value")))))
    reasons = [r for f in fields for r in f.reasons()]
    return read.select(*keys, "value.*", F.concat_ws(";", *reasons).alias("reasons"))


def store_records(records: DataFrame, root: str, table: str) -> dict[str, int]:
    """Store loaded records as one run: rows without reasons in ``table``, in the declared schema, the others in ``quarantine``.

    The rows are read and checked once. Returns how many went where.
    """
    run = Run(records.sparkSession, root)
    checked = run.write("checked", records)
    counts = {table: run.write(table, checked.filter("reasons = ''").drop("reasons")).count(),
              "quarantine": run.write("quarantine", checked.filter("reasons != ''")).count()}
    run.commit()
    return counts
