"""Decode coded columns using a codebook of ``field_name``, ``code`` and ``label_text``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
)

from spokewise.functions.recode import format_code, lookup_field_label
from spokewise.functions.values import is_missing
from spokewise.operators.frequency import count_by
from spokewise.operators.joins import lookup
from spokewise.runtime import collect_at_most

INLINE_CODES = 1_000


def label(field: str) -> Column:
    """Return the label column that :meth:`CodeBook.with_labels` adds for ``field``."""
    return col(f"{field}_label")


class CodeBook:
    """Code-to-label mappings for the given fields, each of which names a column to decode.

    A codebook of up to ``INLINE_CODES`` codes is inlined as map literals, so all columns are decoded
    in a single projection. A larger codebook requires one join per field.
    """

    def __init__(self, code_labels: DataFrame, fields: Sequence[str]):
        self.fields = list(fields)
        self._entries = code_labels.filter(col("field_name").isin(self.fields))
        self._inline = collect_at_most(self._entries, INLINE_CODES)

    def with_labels(self, df: DataFrame) -> DataFrame:
        """Add ``<field>_label`` for every field by exact code match; null if the code is not in the codebook."""
        if self._inline is None:
            return self._join_labels(df)
        labels = {field: {} for field in self.fields}
        for entry in self._inline:
            labels[entry.field_name][entry.code] = entry.label_text
        return df.withColumns(
            {
                f"{field}_label": lookup_field_label(df.schema[field], labels[field])
                for field in labels
            }
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Replace each field's codes with labels. Unmatched codes are kept as strings; NaN becomes null."""
        decoded = {
            field: coalesce(label(field), format_code(df.schema[field]))
            for field in self.fields
        }
        return self.with_labels(df).withColumns(decoded).select(*df.columns)

    def unlisted(self, df: DataFrame) -> DataFrame:
        """Return ``field_name``, ``code`` and ``n_rows`` for each code in ``df`` that has no label."""
        unmatched_cols = []
        for field in self.fields:
            entry = struct(
                lit(field).alias("field_name"),
                format_code(df.schema[field]).alias("code"),
            )
            unmatched_cols.append(
                when(
                    ~is_missing(df.schema[field]) & label(field).isNull(), entry
                ).alias(field)
            )
        unmatched_df = (
            self.with_labels(df)
            .select(unmatched_cols)
            .select(inline(array_compact(array(*self.fields))))
        )
        return count_by(unmatched_df, ["field_name", "code"], "n_rows")

    def _join_labels(self, df: DataFrame) -> DataFrame:
        for field in self.fields:
            entries = self._entries.filter(col("field_name") == field)
            entries = entries.select(
                col("code").alias("_code"), col("label_text").alias(f"{field}_label")
            )
            df = lookup(
                df.withColumn("_code", format_code(df.schema[field])),
                entries,
                ["_code"],
            ).drop("_code")
        return df
