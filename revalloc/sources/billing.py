"""Reading the billing inputs with fixed schemas and a quarantine.

Each input ``<name>`` is read from ``<source>/<name>.parquet`` (a file or a
folder of part files). A file whose column names or types differ from
:data:`INPUT_SCHEMAS` is refused. Two rules reject rows, because the rows they
catch would silently disable a validation: a ``ledger_regions`` row without a
region and a ``revenue_codes`` row without a name. Every other row is kept as
is: no trimming, case folding or de-duplication.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revalloc.session import BROADCAST_ROW_LIMIT
from revalloc.sources.schemas import FURTHER_INPUTS, GROWING_INPUTS, INPUT_SCHEMAS


class SchemaMismatch(ValueError):
    """An input file does not have the fixed schema of its table."""


# Rows whose named column is NULL are quarantined, with the reason given.
REJECT_RULES: dict[str, list[tuple[str, str]]] = {
    "ledger_regions": [("NULL_REGION", "region")],
    "revenue_codes": [("NULL_CODE_NAME", "code_name")],
}


def _same_fields(actual: T.StructType, expected: T.StructType) -> bool:
    a = [(f.name, f.dataType) for f in actual.fields]
    e = [(f.name, f.dataType) for f in expected.fields]
    return a == e


def _reject_reason(name: str) -> Column:
    rules = REJECT_RULES.get(name, [])
    expr = F.lit(None).cast("string")
    for reason, column in reversed(rules):
        expr = F.when(F.col(column).isNull(), F.lit(reason)).otherwise(expr)
    return expr


@dataclass
class BillingTables:
    """The kept rows of every input, plus what was rejected on load."""

    spark: SparkSession
    raw: dict[str, DataFrame]
    kept: dict[str, DataFrame]
    _rule_rows: dict[str, int] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        return self.kept[name]

    def replace(self, **tables: DataFrame) -> "BillingTables":
        """A copy with some inputs swapped, e.g. a new invoice snapshot."""
        kept = dict(self.kept)
        kept.update(tables)
        counted = {n: rows for n, rows in self._rule_rows.items() if n not in tables}
        return BillingTables(self.spark, self.raw, kept, counted)

    def small(self, name: str) -> DataFrame:
        """A rule table, broadcast when its row count is within the limit.

        Rule tables do not grow with billing volume, but their size is checked
        rather than assumed: one counting job covers all of them, and a table
        over the limit is left to a shuffle join.
        """
        if name in GROWING_INPUTS:
            return self.kept[name]
        if name not in self._rule_rows:
            self._count_rule_tables()
        df = self.kept[name]
        return F.broadcast(df) if self._rule_rows[name] <= BROADCAST_ROW_LIMIT else df

    def _count_rule_tables(self) -> None:
        names = [n for n in self.kept if n not in GROWING_INPUTS]
        counts = None
        for n in names:
            c = self.kept[n].agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(n).alias("table_name"), "rows"
            )
            counts = c if counts is None else counts.unionByName(c)
        for row in counts.collect():
            self._rule_rows[row["table_name"]] = int(row["rows"])

    def rejected(self) -> DataFrame:
        """Quarantined rows of every input as (table_name, reason, row_json)."""
        parts = []
        for name, df in self.raw.items():
            if name not in REJECT_RULES:
                continue
            parts.append(
                df.withColumn("reason", _reject_reason(name))
                .filter(F.col("reason").isNotNull())
                .select(
                    F.lit(name).alias("table_name"),
                    "reason",
                    F.to_json(F.struct(*df.columns)).alias("row_json"),
                )
            )
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def load_report(self) -> DataFrame:
        """One row per input: rows read, kept and rejected."""
        parts = []
        for name, df in self.raw.items():
            reason = _reject_reason(name)
            parts.append(
                df.agg(
                    F.count(F.lit(1)).alias("rows_read"),
                    F.count_if(reason.isNull()).alias("rows_kept"),
                    F.count_if(reason.isNotNull()).alias("rows_rejected"),
                ).select(F.lit(name).alias("table_name"), "rows_read", "rows_kept", "rows_rejected")
            )
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def read_input(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read one input, refusing it if any of its part files deviates from the fixed schema.

    Spark reads all files' footers in parallel and merges their schemas, in which another type
    or a further column of any file shows. A column that only some files lack does not show:
    it reads as NULL there.
    """
    expected = (INPUT_SCHEMAS | FURTHER_INPUTS)[name]
    path = f"{source.rstrip('/')}/{name}.parquet"
    try:
        found = spark.read.option("mergeSchema", True).parquet(path).schema
    except (PySparkException, Py4JJavaError) as differing:
        if "CANNOT_MERGE" not in str(differing):
            raise
        raise SchemaMismatch(f"{name}: its part files have different types: {differing}") from differing
    if not _same_fields(found, expected):
        raise SchemaMismatch(
            f"{name}: expected {expected.simpleString()}, found {found.simpleString()}"
        )
    return spark.read.schema(expected).parquet(path)


def scan_billing_tables(
    spark: SparkSession, source: str, names: tuple[str, ...] | None = None
) -> BillingTables:
    """Read the inputs (all twelve by default) and apply the reject rules."""
    raw, kept = {}, {}
    for name in names or tuple(INPUT_SCHEMAS):
        df = read_input(spark, source, name)
        raw[name] = df
        kept[name] = df.filter(_reject_reason(name).isNull()) if name in REJECT_RULES else df
    return BillingTables(spark, raw, kept)


def write_quarantine(tables: BillingTables, target: str) -> None:
    """Write rejected rows, with table name and reason, under ``target``."""
    (
        tables.rejected()
        .write.mode("overwrite")
        .partitionBy("table_name")
        .parquet(f"{target.rstrip('/')}/quarantine")
    )
