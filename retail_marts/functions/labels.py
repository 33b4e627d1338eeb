"""Text labels for report figures (billions, millions, thousands, separators)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def scaled_label(x: Column, style: str = "auto") -> Column:
    """Format a figure as report text, NULL as 'N/A'.

    Styles:
      - ``bn``: billions with two decimals, '2.05bn'
      - ``M``: whole millions, '123M'
      - ``auto``: '2.05bn' from a billion, '12.3M' from a million, else '12,345'
      - ``MK``: '1.23M' from a million, '12.3K' from a thousand, else '12.34'
      - ``comma``: thousands separators and two decimals, '12,345.68'
    """
    v = x.cast("double")
    if style == "bn":
        out = F.format_string("%.2fbn", v / 1e9)
    elif style == "M":
        out = F.format_string("%.0fM", v / 1e6)
    elif style == "auto":
        out = (
            F.when(F.abs(v) >= 1e9, F.format_string("%.2fbn", v / 1e9))
            .when(F.abs(v) >= 1e6, F.format_string("%.1fM", v / 1e6))
            .otherwise(F.format_number(v, 0))
        )
    elif style == "MK":
        out = (
            F.when(v >= 1e6, F.format_string("%.2fM", v / 1e6))
            .when(v >= 1e3, F.format_string("%.1fK", v / 1e3))
            .otherwise(F.format_string("%.2f", v))
        )
    elif style == "comma":
        out = F.format_number(v, 2)
    else:
        raise ValueError(f"unknown label style {style!r}")
    return F.when(v.isNull(), F.lit("N/A")).otherwise(out)
