"""Anomaly scoring of movement lines and restatements against each client's history.

Movement sizes vary multiplicatively, so each client is modelled with a log-normal distribution.
It is fitted on the client's files *before* the one being scored, so a bad file cannot mask its own
anomalies, however many lines it has. With little history, estimates shrink towards a prior based on
five population statistics computed over all files. Scores are one-sided: small movements are normal.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyweave.operators.columns import decimals_as_doubles
from tallyweave.operators.fill import timeline_window
from tallyweave.operators.joins import hot_keys_by_count, salted_join
from tallyweave.plans.bank.audits import find_overwrites
from tallyweave.plans.bank.ledger import CELL_KEY, Ledger
from tallyweave.plans.bank.lines import CLIENT_KEY
from tallyweave.scratch import materialize

CLIENT_FILE_KEY = ["cpf", "file_date", "nome"]
MOMENTS = ("n", "sum", "squares", "balance")
# Weight of the pooled variance prior, as an equivalent number of the client's own lines.
SPREAD_PRIOR_LINES = 20
MIN_VARIANCE = 0.01


@dataclass(frozen=True)
class PopulationStats:
    """Log-size statistics over all clients: mean, regression on log balance, and variances."""

    mean: float
    mean_balance: float
    slope: float
    between_clients: float
    within_client: float


def compute_anomaly_scores(ledger: Ledger, threshold: float = 4.0) -> DataFrame:
    """Score each valid movement line with an amount and each restatement, labelled by ``item``.

    ``score`` is the number of standard deviations by which a line, or a restatement's change,
    exceeds the client's ``usual_size``. A row is ``flagged`` with a ``reason``: ``outsized`` at or
    above ``threshold``, or a restatement that is an exact ``sign_flip`` or ``unit_slip``.
    """
    moments = materialize(_compute_moments(ledger))
    profiles = _build_client_profiles(moments, _fit_population_stats(moments))

    movements = ledger.kept.filter("file_date IS NOT NULL AND amount IS NOT NULL")
    lines = decimals_as_doubles(movements).selectExpr(*CELL_KEY, "file_date", "amount")
    items = lines.unionByName(
        _build_restatement_features(movements), allowMissingColumns=True
    )
    hot_keys = hot_keys_by_count(moments, CLIENT_FILE_KEY, "n_lines")
    scored = salted_join(items, profiles, CLIENT_FILE_KEY, hot=hot_keys).withColumn(
        "score",
        F.expr("greatest((ln(abs(coalesce(change, amount))) - centre) / spread, 0)"),
    )
    reason = F.coalesce("slip", F.when(F.col("score") >= threshold, "outsized"))
    return scored.select(
        F.expr("if(old_amount IS NULL, 'line', 'restatement') AS item"),
        "file_date",
        *CELL_KEY,
        "amount",
        "old_amount",
        F.exp("centre").alias("usual_size"),
        "score",
        reason.isNotNull().alias("flagged"),
        reason.alias("reason"),
    )


def _build_restatement_features(movements: DataFrame) -> DataFrame:
    """Return restatements with ``change`` scaled to one line and sign/unit errors in ``slip``."""
    versions = movements.groupBy(*CELL_KEY, "file_date").agg(
        F.sum("amount").alias("amount"), F.count("*").alias("n")
    )
    # A sum of n signed amounts is about sqrt(n) times as large as a single amount.
    restatements = find_overwrites(versions).selectExpr(
        *CELL_KEY,
        "file_date",
        "amount",
        "old.amount AS old_amount",
        "(amount - old.amount) / sqrt(n + old.n) AS change",
        """CASE WHEN amount = 0 THEN NULL
            WHEN amount = -old.amount THEN 'sign_flip'
            WHEN amount = old.amount * 100 OR amount * 100 = old.amount THEN 'unit_slip'
        END AS slip""",
    )
    return decimals_as_doubles(restatements)


def _compute_moments(ledger: Ledger) -> DataFrame:
    """Compute log-size moments per client and file, and the opening snapshot's log balance."""
    log_size = F.when(F.isnotnull("file_date"), F.ln(F.abs("amount")))
    log_sizes = decimals_as_doubles(ledger.kept).withColumn("size", log_size)
    return log_sizes.groupBy(*CLIENT_FILE_KEY).agg(
        F.count("*").alias("n_lines"),
        F.count("size").alias("n"),
        F.sum("size").alias("sum"),
        F.expr("sum(size * size) AS squares"),
        F.expr("if(file_date IS NULL, log1p(abs(max(amount))), NULL) AS balance"),
    )


def _fit_population_stats(moments: DataFrame) -> PopulationStats:
    client_stats = moments.groupBy(*CLIENT_KEY).agg(
        F.expr("sum(n) AS n"),
        F.expr("try_divide(sum(sum), sum(n)) AS mean"),
        F.expr("sum(squares) AS squares"),
        F.expr("max(balance) AS balance"),
    )
    population_stats = client_stats.filter("n > 0").selectExpr(
        "coalesce(avg(mean), 0) AS mean",
        "coalesce(avg(balance), 0) AS mean_balance",
        "coalesce(regr_slope(mean, balance), 0) AS slope",
        f"greatest(coalesce(var_samp(mean), 1), {MIN_VARIANCE}) AS between_clients",
        f"""greatest(coalesce(try_divide(sum(squares - n * mean * mean), sum(n - 1)), 1),
                     {MIN_VARIANCE}) AS within_client""",
    )
    return PopulationStats(**population_stats.first().asDict())


def _build_client_profiles(
    moments: DataFrame, population: PopulationStats
) -> DataFrame:
    """Predict the log size's ``centre`` and ``spread`` per client and file from earlier files."""
    history_window = timeline_window(CLIENT_KEY, "file_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    history = moments.select(
        *CLIENT_FILE_KEY,
        *(F.sum(name).over(history_window).alias(name) for name in MOMENTS),
    ).fillna({"n": 0, "sum": 0.0, "squares": 0.0, "balance": population.mean_balance})

    n, total, sum_squares, balance = map(F.col, ("n", "sum", "squares", "balance"))
    prior_mean = population.mean + population.slope * (
        balance - population.mean_balance
    )
    prior_weight = population.within_client / population.between_clients
    squared_deviations = sum_squares - total * total / F.greatest(n, F.lit(1))
    variance = (squared_deviations + SPREAD_PRIOR_LINES * population.within_client) / (
        F.greatest(n - 1, F.lit(0)) + SPREAD_PRIOR_LINES
    )
    return history.select(
        *CLIENT_FILE_KEY,
        ((total + prior_weight * prior_mean) / (n + prior_weight)).alias("centre"),
        F.sqrt(variance * (1 + 1 / (n + prior_weight))).alias("spread"),
    )
