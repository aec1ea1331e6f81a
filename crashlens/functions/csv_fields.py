"""Splitting raw CSV text lines into fields with native array functions.

A line splits at commas outside double quotes.  A double quote outside a
quoted part opens one; inside, a doubled quote is a literal quote and a
single quote closes it.  Quote marks themselves are removed and a trailing
comma gives an empty last field.  An unclosed quote runs to the end of the
line.

One regular expression finds whole fields; those with quote marks lose them
in a second step.  Both read a line once, and everything runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A quoted part, closed or open to the end of the line; its inside is group 1.
# Possessive quantifiers keep the matcher iterative on long fields.
_QUOTED = r'"([^"]*+(?:""[^"]*+)*+)(?:"|$)'
# A comma and the field after it: plain runs and quoted parts in any order.
_FIELD = f',((?:[^,"]++|{_QUOTED})*+)'


def split_csv_line(c) -> Column:
    """Array of the line's fields (empty fields are empty strings)."""
    line = F.col(c) if isinstance(c, str) else c
    # With a comma in front, every field follows one, the first and the empty ones too.
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1))

    def unquoted(field: Column) -> Column:
        inner = F.regexp_replace(field, _QUOTED, "$1")
        return F.when(field.contains('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)

    return F.transform(fields, unquoted)


def with_csv_fields(df: DataFrame, line_col: str = "line", out: str = "fields") -> DataFrame:
    """Add the split fields of ``line_col`` as column ``out``, evaluated once.

    The split is produced by a generator (``inline`` of a one-element array),
    so later filters and projections refer to the materialised column and
    the optimizer cannot copy the split expression into each reference.
    """
    one = F.array(F.struct(split_csv_line(line_col).alias(out)))
    return df.select("*", F.inline(one))
