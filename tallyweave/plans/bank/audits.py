"""Ledger audits: overwritten values, point-in-time totals and the effect of fill order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweave.functions.dates import date_array
from tallyweave.functions.extract_names import file_date
from tallyweave.operators.bounded import materialise
from tallyweave.operators.columns import (
    decimals_as_doubles,
    with_columns_evaluated_once,
)
from tallyweave.operators.fill import running_totals, timeline_window
from tallyweave.operators.joins import lookup_join
from tallyweave.operators.merge import file_precedence
from tallyweave.plans.bank.ledger import CELL_KEY, Ledger
from tallyweave.plans.bank.lines import CLIENT_KEY, ledger_day, get_active_files


def find_overwrites(versions: DataFrame) -> DataFrame:
    """Return versions that overwrite a cell, with the previous version in the struct ``old``."""
    payload = F.struct(*(name for name in versions.columns if name not in CELL_KEY))
    previous = F.lag(payload).over(
        timeline_window(["ledger_day", *CLIENT_KEY], "file_date")
    )
    return (
        versions.filter("amount IS NOT NULL")
        .withColumn("old", previous)
        .filter("old IS NOT NULL")
    )


def find_restatements(ledger: Ledger) -> DataFrame:
    """Return every value overwritten by a later file, with the difference and the delay in days."""
    restatements = find_overwrites(ledger.versions).selectExpr(
        *CELL_KEY,
        "file_date",
        "old.file_date AS old_file_date",
        "old.amount AS old_amount",
        "amount AS new_amount",
        "amount - old.amount AS difference",
        "datediff(file_date, ledger_day) AS days_late",
    )
    return decimals_as_doubles(restatements)


def diff_resent_files(movement_lines: DataFrame) -> DataFrame:
    """Return the amounts ``added``, ``changed`` or ``withdrawn`` by each resent file.

    A resent file fully replaces its previous version, so these do not appear as restatements.
    """
    files = movement_lines.select("source_file").distinct()
    dated_files = with_columns_evaluated_once(
        files, file_date=file_date("source_file")
    ).dropna()
    previous_file = F.lag("source_file").over(
        Window.partitionBy("file_date").orderBy("source_file")
    )
    pairs = dated_files.select("file_date", previous_file, "source_file").dropna()
    pairs = pairs.toDF("file_date", "old_file", "new_file")
    paired_files = materialise(
        pairs.withColumn("source_file", F.explode(F.array("old_file", "new_file")))
    )
    lines = movement_lines.filter("cpf IS NOT NULL")
    if paired_files.isLocal():
        # Filter by path so the scan can prune all other files.
        paths = {row.source_file for row in paired_files.collect()}
        lines = lines.filter(F.col("source_file").isin(paths))
    diffs = (
        lookup_join(lines, paired_files, ["source_file"])
        .groupBy(*pairs.columns, *CLIENT_KEY, ledger_day().alias("ledger_day"))
        .agg(
            F.expr("sum(amount) FILTER (WHERE source_file = old_file) AS old_amount"),
            F.expr("sum(amount) FILTER (WHERE source_file = new_file) AS new_amount"),
        )
        .filter("ledger_day IS NOT NULL AND NOT old_amount <=> new_amount")
    )
    change_type = F.when(F.isnull("old_amount"), "added").when(
        F.isnull("new_amount"), "withdrawn"
    )
    return decimals_as_doubles(
        diffs.withColumn("change", change_type.otherwise("changed"))
    )


def summarize_ledger_versions(ledger: Ledger) -> DataFrame:
    """Return the ledger's size and closing total as of each active movement file.

    To avoid one merge per file, each version is assigned the interval of files in which it is the
    client's closing amount: from its own file until the first that has a later day or restates the
    same day. Deltas at the start and end of each interval are then summed cumulatively by file.
    """
    latest_first = timeline_window(CLIENT_KEY, F.desc("ledger_day"), F.desc("file"))
    superseding_window = latest_first.rowsBetween(Window.unboundedPreceding, -1)
    is_restatement = (
        F.lead("ledger_day").over(latest_first).eqNullSafe(F.col("ledger_day"))
    )
    intervals = (
        ledger.versions.filter("amount IS NOT NULL")
        .withColumn("file", file_precedence())
        .withColumns(
            {"until": F.min("file").over(superseding_window), "is_new": ~is_restatement}
        )
        .groupBy("file", "until")
        .agg(
            F.count("*").alias("n"),
            F.count_if("is_new").alias("n_cells"),
            F.sum("amount").alias("total"),
        )
    )
    closing_flag = F.expr("int(until IS NULL OR until > file)")

    def build_delta(file_col: str, sign: Column, cell_count: Column) -> Column:
        return F.struct(
            F.col(file_col).alias("file"),
            (sign * F.col("n")).alias("n_clients"),
            cell_count.alias("n_cells"),
            (sign * F.col("total")).alias("closing_total"),
        )

    start = build_delta("file", closing_flag, F.col("n_cells"))
    end = build_delta("until", -closing_flag, F.lit(0))
    deltas = intervals.select(F.inline(F.array(start, end))).filter("file IS NOT NULL")
    files = get_active_files(ledger.lines).select(
        file_precedence().alias("file"), "file_date"
    )
    metric_cols = ["n_clients", "n_cells", "closing_total"]
    per_file = (
        deltas.unionByName(files, allowMissingColumns=True)
        .groupBy("file")
        .agg(
            F.max("file_date").alias("file_date"),
            *(F.sum(name).alias(name) for name in metric_cols),
        )
    )
    totals = running_totals(per_file, "file_date", metric_cols)
    return decimals_as_doubles(totals.filter("file_date IS NOT NULL").drop("file"))


def diff_fill_orders(ledger: Ledger) -> DataFrame:
    """Return the positions that differ when forward-filling in file order versus calendar order.

    File order sorts days by the first file containing them, then by the raw date string. Since
    ``dd/MM/yyyy`` sorts by day of month, a day can be filled from a later one (``from_future``).

    Each cell covers an interval of days in either order. Only days inside its file-order interval
    but outside its calendar interval can differ, so only those are exploded into rows.
    """
    days = ledger.file_days.groupBy("ledger_day", "data_ref").agg(
        F.min(file_precedence()).alias("file")
    )
    in_file_order = sorted(days.collect(), key=lambda day: (day.file, day.data_ref))
    ordered_days = date_array(day.ledger_day for day in in_file_order)
    cell = F.struct(
        F.col("ledger_day").alias("start"),
        F.array_position(ordered_days, F.col("ledger_day")).cast("int").alias("place"),
        F.col("amount").cast("double").alias("amount"),
    )
    clients = (
        ledger.cells()
        .groupBy(*CLIENT_KEY)
        .agg(F.sort_array(F.collect_list(cell)).alias("cells"))
    )
    # The first interval covers the days before the client's first cell.
    intervals = F.expr("""concat(
            array(named_struct(
                'place', 1, 'start', date(NULL), 'end', cells[0].start, 'amount', double(NULL))),
            sort_array(transform(cells, (c, i) -> named_struct(
                'place', c.place, 'start', c.start, 'end', get(cells, i + 1).start,
                'amount', c.amount))))""")

    def find_candidate_positions(interval: Column, i: Column) -> Column:
        next_start = F.coalesce(
            F.get("stretches", i + 1)["place"], F.lit(len(in_file_order) + 1)
        )
        covered_days = F.slice(
            ordered_days, interval["place"], next_start - interval["place"]
        )
        candidate_days = F.filter(
            covered_days,
            lambda day: (day < interval["start"]) | (day >= interval["end"]),
        )
        return F.transform(candidate_days, lambda day: build_position(day, interval))

    def build_position(day: Column, interval: Column) -> Column:
        cells_to_date = F.filter("cells", lambda c: c["start"] <= day)
        return F.struct(
            day.alias("ledger_day"),
            F.try_element_at(cells_to_date, F.lit(-1))["amount"].alias(
                "calendar_amount"
            ),
            interval["amount"].alias("file_order_amount"),
            F.coalesce(interval["start"] > day, F.lit(False)).alias("from_future"),
        )

    positions = F.inline(F.flatten(F.transform("stretches", find_candidate_positions)))
    candidates = with_columns_evaluated_once(clients, stretches=intervals).select(
        *CLIENT_KEY, positions
    )
    return candidates.filter("NOT calendar_amount <=> file_order_amount")
