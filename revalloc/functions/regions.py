"""Region codes are text: '0', '00' and '01' are different ledger regions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pad2(number: Column) -> Column:
    """Region number as text, left-padded with zeros to two digits.

    1 gives '01', 12 gives '12' and 123 stays '123'. NULL stays NULL, where a
    bare ``format_string`` would give the text 'null' and ``lpad`` would cut 123.
    """
    return F.when(number.isNotNull(), F.format_string("%02d", number.cast("long")))


def name_suffix(code_name: Column) -> Column:
    """The last two characters of a region-coded revenue code name."""
    return F.right(code_name, F.lit(2))


def bill_class(bill_type_id: Column, bill_classes) -> Column:
    """Bill class of a bill type, NULL for types no class covers."""
    expr = None
    for name, types in bill_classes:
        cond = bill_type_id.isin(list(types))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr if expr is not None else F.lit(None).cast("string")
