"""Invoice selection, batching and batch headers.

A batch is the set of eligible invoices sharing company, bill class and VAT
date. Batches are a grouping key, never a driver loop: every operator here
handles all batches of a run at once.

The invoice side is reduced once to *invoice tags*: one row per bill key
(account_num, bill_seq) and batch, carrying how many invoice rows and bill rows
stand behind it. Bill lines are shuffled once, to meet the tags of their bills, and
summed per batch after that. A bill with very many lines (a large corporate account)
is cut into pieces, and repeated invoice rows still count as often as the plain joins
would count them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revalloc.functions.regions import bill_class
from revalloc.session import FEW_ROWS, looked_up, materialize
from revalloc.settings import RunOptions
from revalloc.sources.schemas import BATCH_KEY, HEADER_COLUMNS

BILL_KEY = ["account_num", "bill_seq"]
# Lines of one bill that a task joins at most, about.
PIECE_LINES = 1_000_000
# Lines are counted in so many buckets of bills to find very long ones.
BILL_BUCKETS = 65_536
# Bills that a task matches with their invoices at most, about; it then needs some 500 MB.
TASK_BILLS = 500_000
# Where bills are more than so many times the invoices of a run, those of other invoices are dropped first.
FEW_INVOICES = 3
# More tags or bills than this are not broadcast.
FEW_TAGS = FEW_ROWS
# The bitmap that marks bills has 8 bits a bill or more, up to this many bits in all.
MOST_BITS = 2**27


# ---------------------------------------------------------------- invoices

def park_non_invoices(invoices: DataFrame, opts: RunOptions) -> DataFrame:
    """Move source-group rows whose type is set but not the invoice type to the parked group.

    The test is exact and case sensitive; a NULL type stays in the source group.
    """
    g, t = F.col("group_id"), F.col("invoice_type")
    moved = (g == opts.source_group) & t.isNotNull() & (t != opts.invoice_type)
    return invoices.withColumn(
        "group_id", F.when(moved, F.lit(opts.parked_group)).otherwise(g).cast("int")
    )


def stamp_invoices(invoices: DataFrame, opts: RunOptions, new_group: int) -> DataFrame:
    """Move every invoice of the source group to the new group, whatever its batch's outcome."""
    g = F.col("group_id")
    taken = (g == opts.source_group) & (F.col("invoice_type") == opts.invoice_type)
    return invoices.withColumn("group_id", F.when(taken, F.lit(new_group)).otherwise(g).cast("int"))


def moved_invoices(invoices: DataFrame, opts: RunOptions, new_group: int) -> DataFrame:
    """The bill keys of the source group that a run moves, and the group each goes to (``moved_to``)."""
    kind = F.col("invoice_type")
    to = F.when(kind == opts.invoice_type, F.lit(new_group)).when(kind.isNotNull(), F.lit(opts.parked_group))
    return invoices.filter((F.col("group_id") == opts.source_group) & kind.isNotNull()).groupBy(*BILL_KEY).agg(
        F.max(to).cast("int").alias("moved_to"))


def invoices_of_batches(
    invoices: DataFrame, bills: DataFrame, companies: DataFrame, headers: DataFrame, opts: RunOptions
) -> DataFrame:
    """The source group's invoices of the headers' batches.

    Only invoices of the headers' companies and VAT dates are looked up among the bills.
    """
    names = companies.select("company_id", "company_name").join(headers.select("company_id").distinct(), "company_id")
    keys = headers.select("company_id", "bill_class", F.col("vat_date").alias("_vat")).distinct()
    days = keys.select("company_id", "_vat").distinct()
    taken = invoices.filter(F.col("group_id") == opts.source_group).join(names.select("company_name", "company_id"), "company_name")
    taken = materialize(taken.join(
        days, (taken["company_id"] == days["company_id"]) & taken["vat_date"].eqNullSafe(days["_vat"]), "left_semi"))
    classes = bills_of(taken, bills).select(*BILL_KEY, bill_class(F.col("bill_type_id"), opts.bill_classes).alias("bill_class")).distinct()
    tagged = taken.join(classes, BILL_KEY)
    same = [tagged["company_id"] == keys["company_id"], tagged["bill_class"] == keys["bill_class"],
            tagged["vat_date"].eqNullSafe(keys["_vat"])]
    return tagged.join(keys, same).select(*[tagged[c] for c in invoices.columns])


def next_group_id(invoices: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """One row: the highest group in use plus one, at least 1."""
    groups = invoices.select("group_id")
    if headers is not None:
        groups = groups.unionByName(headers.select("group_id"))
    return groups.agg(
        F.greatest(F.coalesce(F.max("group_id"), F.lit(0)) + F.lit(1), F.lit(1))
        .cast("int").alias("group_id")
    )


# ---------------------------------------------------------------- batching

def grouped_class(group_id, bill_class_) -> Column:
    """A bill class that also names the invoices' group, so that batches of several groups stay apart."""
    return F.format_string("%010d/%s", group_id, bill_class_)


def split_group(df: DataFrame) -> DataFrame:
    """Turn a grouped ``bill_class`` back into ``group_id`` and ``bill_class``."""
    parts = F.split("bill_class", "/", 2)
    return df.withColumn("group_id", parts[0].cast("int")).withColumn("bill_class", parts[1])


def classed_bills(bills: DataFrame, opts: RunOptions) -> DataFrame:
    """Bills of a covered type with their class, partitioned by bill key.

    Repeated bill rows are counted, not dropped; the hash partitioning on the
    bill key is the one every later join on that key reuses. The number of partitions
    follows the bills: sized by bytes, tasks would get too many of these short rows and spill.
    Tasks of that size also look bills up by hash, which spares sorting them and their invoices.
    """
    rows = bills.count()
    tasks = max(bills.sparkSession.sparkContext.defaultParallelism, -(-rows // TASK_BILLS))
    classed = (
        bills.select(*BILL_KEY, bill_class(F.col("bill_type_id"), opts.bill_classes).alias("bill_class"))
        .filter(F.col("bill_class").isNotNull())
        .repartition(tasks, *BILL_KEY)
        .groupBy(*BILL_KEY, "bill_class")
        .agg(F.count(F.lit(1)).alias("bill_rows"))
    )
    return classed.hint("shuffle_hash") if rows > FEW_TAGS else classed


def bills_of(invoices: DataFrame, bills: DataFrame) -> DataFrame:
    """The bills of the invoices and a few others; all bills unless the invoices are few beside them.

    A rerun of one group or a late delivery thus does not shuffle and sort every bill there is.
    """
    if FEW_INVOICES * invoices.count() >= bills.count():
        return bills
    return materialize(marked_lines(bills, invoices))


def invoice_tags(
    invoices: DataFrame, bills: DataFrame, companies: DataFrame, opts: RunOptions, all_groups: bool = False
) -> DataFrame:
    """Per bill key and batch: how many invoice rows of the source group stand behind it.

    ``in_rows`` counts invoice-type rows times bill rows (an inner join of both,
    as the code totals and batch counts use); ``any_rows`` counts rows of any
    type once per bill key (the account-region totals semi-join the bills).
    With ``all_groups`` every given invoice counts, whatever its group, and the
    bill class is a :func:`grouped_class`.
    """
    inv = (
        (invoices if all_groups else invoices.filter(F.col("group_id") == opts.source_group))
        .select(*BILL_KEY, "vat_date", "company_name", "group_id",
                (F.col("invoice_type") == opts.invoice_type).alias("is_in"))
        .join(companies.select("company_id", "company_name"), "company_name")
    )
    tagged = inv.join(classed_bills(bills, opts), BILL_KEY)
    if all_groups:
        tagged = tagged.withColumn("bill_class", grouped_class("group_id", "bill_class"))
    return (
        tagged.groupBy(*BILL_KEY, "company_id", "vat_date", "bill_class")
        .agg(
            F.sum(F.when(F.col("is_in"), F.col("bill_rows")).otherwise(0)).alias("in_rows"),
            F.count(F.lit(1)).alias("any_rows"),
        )
    )


def discover_batches(tags: DataFrame) -> DataFrame:
    """Batches of eligible invoices with their invoice counts.

    ``invoice_count`` counts joined invoice rows with a VAT date; invoices
    without one form their own batch with count 0.
    """
    return (
        tags.filter(F.col("in_rows") > 0)
        .groupBy(*BATCH_KEY)
        .agg(
            F.sum(F.when(F.col("vat_date").isNotNull(), F.col("in_rows")).otherwise(0))
            .cast("long").alias("invoice_count")
        )
        .select("company_id", "bill_class", "vat_date", "invoice_count")
    )


def history_marks(headers: DataFrame | None) -> tuple[int | None, int]:
    """(Y, M): the highest year prefix and the highest suffix of earlier numbers."""
    if headers is None:
        return None, 0
    row = headers.agg(
        F.max(F.substring("extraction_seq", 1, 2).try_cast("int")).alias("y"),
        F.max(F.regexp_extract("extraction_seq", r"^\d+-(\d+)", 1).try_cast("int")).alias("m"),
    ).first()
    return row["y"], (row["m"] or 0)


def number_batches(keys: DataFrame, opts: RunOptions, history: DataFrame | None = None,
                   first: tuple[Column, ...] = ()) -> DataFrame:
    """Give each batch its number YY-NNNNNNN, continuing from earlier runs.

    Rank n runs over ``first``, company, bill class and VAT date (NULL last). With Y the
    highest earlier year and M the highest earlier suffix: the suffix is M + n
    in the same year; in a new year (or without history) it is 1 for n = 1 and
    max(M, 1) + n - 1 after that. A history from a later year is refused. The
    ranking window is global, which is fine: its input is one row per batch.
    """
    yy = opts.run_year2
    y, m = history_marks(history)
    if y is not None and y > yy:
        raise ValueError(f"earlier batch numbers are from year {y:02d}, after the run year {yy:02d}")
    n = F.row_number().over(
        Window.orderBy(*first, F.col("company_id").asc(), F.col("bill_class").asc(),
                       F.col("vat_date").asc_nulls_last())
    )
    if y == yy:
        suffix = F.lit(m) + n
    else:
        suffix = F.when(n == 1, F.lit(1)).otherwise(F.lit(max(m, 1)) + n - 1)
    return keys.withColumn("extraction_seq", F.format_string("%02d-%07d", F.lit(yy), suffix))


def open_batches(numbered: DataFrame, new_group: int | Column, earlier: DataFrame | None = None) -> DataFrame:
    """Pending headers for the numbered batches, beside any earlier headers."""
    fresh = numbered.select(
        (new_group if isinstance(new_group, Column) else F.lit(new_group)).cast("int").alias("group_id"),
        "extraction_seq", "company_id", "vat_date", "bill_class", "invoice_count",
        F.lit(None).cast("date").alias("extraction_date"),
        F.lit(None).cast("long").alias("total_amount"),
        F.lit("PENDING").alias("status"),
    )
    return fresh if earlier is None else earlier.select(*HEADER_COLUMNS).unionByName(fresh)


def pending_batches(headers: DataFrame) -> DataFrame:
    """Headers without an extraction date, whatever their status or group; NULL total reads 0."""
    return headers.filter(F.col("extraction_date").isNull()).withColumn(
        "total_amount", F.coalesce(F.col("total_amount"), F.lit(0).cast("long"))
    ).select(*HEADER_COLUMNS)


def invalidate_group(headers: DataFrame, group: int) -> DataFrame:
    """Mark every header of ``group`` INVALID; detail rows and other groups stay."""
    return headers.withColumn(
        "status", F.when(F.col("group_id") == group, F.lit("INVALID")).otherwise(F.col("status"))
    ).select(*HEADER_COLUMNS)


# ---------------------------------------------------------------- lines

def regular_lines(bill_lines: DataFrame, opts: RunOptions) -> DataFrame:
    return bill_lines.filter(F.col("feed_id") == opts.regular_feed)


def batch_lines(
    bill_lines: DataFrame, invoices: DataFrame, bills: DataFrame, companies: DataFrame,
    opts: RunOptions, piece_lines: int = PIECE_LINES,
) -> DataFrame:
    """Each regular bill line tagged with its batch, once per matching invoice row.

    This is the line-grain view (for reports that need single lines); the totals use
    :func:`bill_code_lines`, which aggregates before joining. Invoices meet their bills
    first, so that lines are joined once. A bill with more than ``piece_lines`` lines is cut
    into pieces, each joined on its own, so that no task gets all of it.
    """
    classed = bills.select(*BILL_KEY, bill_class(F.col("bill_type_id"), opts.bill_classes).alias("bill_class")) \
        .filter(F.col("bill_class").isNotNull())
    tagged = (
        invoices.filter((F.col("group_id") == opts.source_group)
                        & (F.col("invoice_type") == opts.invoice_type)
                        & F.col("vat_date").isNotNull())
        .select(*BILL_KEY, "vat_date", "company_name")
        .join(companies.select("company_id", "company_name"), "company_name")
        .join(classed, BILL_KEY)
    )
    lines = regular_lines(bill_lines, opts).select(*BILL_KEY, "code_text", "amount")
    return in_pieces(lines, tagged, piece_lines).select(
        "company_id", "bill_class", "vat_date", "account_num", "bill_seq", "code_text", "amount")


def bill_bucket() -> Column:
    return F.pmod(F.xxhash64(*BILL_KEY), F.lit(BILL_BUCKETS)).cast("int")


def long_buckets(lines: DataFrame, piece_lines: int = PIECE_LINES) -> DataFrame:
    """Buckets of bills with more than ``piece_lines`` lines, and into how many ``pieces`` they go.

    Counting per bucket takes next to no shuffle. A very long bill is cut with its few neighbours.
    """
    return materialize(
        lines.groupBy(bill_bucket().alias("_bucket")).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > piece_lines)
        .select("_bucket", F.ceil(F.col("n") / piece_lines).cast("int").alias("pieces")))


def in_pieces(lines: DataFrame, tagged: DataFrame, piece_lines: int = PIECE_LINES, how: str = "inner",
              hashed: bool = False, counted: DataFrame | None = None) -> DataFrame:
    """Join lines with the tags of their bills, long bills in several pieces.

    With ``hashed`` each task holds its tags in memory, and the far more numerous lines need no sorting.
    Long bills are found among ``counted``, all of ``lines`` and maybe more, where those are cheaper to read.
    """
    def held(tags: DataFrame) -> DataFrame:
        return tags.hint("shuffle_hash") if hashed else tags

    long = long_buckets(lines if counted is None else counted, piece_lines)
    if long.isEmpty():
        return lines.join(held(tagged), BILL_KEY, how)
    long = F.broadcast(long)
    # Equal lines of one scan partition share a piece; a retried task deals them out alike.
    dealt = lines.withColumn("_scan", F.spark_partition_id()).withColumn("_bucket", bill_bucket()).join(long, "_bucket", "left").withColumn(
        "piece", F.coalesce(F.pmod(F.xxhash64("code_text", "amount", "_scan"), F.col("pieces")), F.lit(0)).cast("int"))
    copied = tagged.withColumn("_bucket", bill_bucket()).join(long, "_bucket", "left").withColumn(
        "piece", F.explode(F.sequence(F.lit(0), F.coalesce("pieces", F.lit(1)) - 1)))
    return dealt.drop("pieces", "_bucket", "_scan").join(held(copied.drop("pieces", "_bucket")), [*BILL_KEY, "piece"], how)


def marked_lines(lines: DataFrame, tags: DataFrame) -> DataFrame:
    """The lines whose bill has tags, and a few others whose bill key has the same hash.

    A run over some of the invoices would else shuffle the lines of all bills, only for the
    join with the tags to drop them. The bitmap of hashed bill keys is small enough for every task.
    """
    bits = min(MOST_BITS, 1 << max(16, (8 * tags.count()).bit_length()))
    place = F.pmod(F.xxhash64(*BILL_KEY), F.lit(bits))
    word, bit = F.floor(place / 64), F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(place, F.lit(64)).cast("int"))
    marks = materialize(tags.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_marks")))
    return lines.withColumn("_word", word).join(F.broadcast(marks), "_word") \
        .filter(F.col("_marks").bitwiseAND(bit) != 0).select(*lines.columns)


def bill_code_lines(bill_lines: DataFrame, tags: DataFrame, opts: RunOptions, piece_lines: int = PIECE_LINES) -> DataFrame:
    """Regular lines tagged with their batch, to be summed per batch, code text or account.

    Each line is weighted by the invoice rows behind its bill key: ``in_amount`` /
    ``in_lines`` for the code totals (invoice-type rows), ``any_amount`` / ``any_lines``
    for the account-region totals (rows of any type). Lines are not summed per bill first:
    a bill has few lines of one code, so that would shuffle nearly all of them once more.
    Where tags have their accounts' regions, lines carry these too.
    """
    regular = regular_lines(bill_lines, opts).select("code_text", *BILL_KEY, "amount")
    placed = [c for c in ("source_region", "located") if c in tags.columns]
    return in_pieces(marked_lines(regular, tags), tags, piece_lines, hashed=looked_up(tags, FEW_TAGS), counted=regular).select(
        *BATCH_KEY, "account_num", "code_text", *placed,
        (F.col("amount") * F.col("in_rows")).alias("in_amount"),
        F.col("in_rows").alias("in_lines"),
        (F.col("amount") * F.col("any_rows")).alias("any_amount"),
        F.col("any_rows").alias("any_lines"),
    )
