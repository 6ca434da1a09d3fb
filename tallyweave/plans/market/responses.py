"""Parse coin history from API responses containing ``[epoch milliseconds, value]`` series."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.dates import SECONDS_PER_DAY
from tallyweave.functions.numbers import finite_or_null, is_positive
from tallyweave.operators.columns import with_columns_evaluated_once
from tallyweave.operators.ranking import get_latest_per_key
from tallyweave.plans.market.assets import COIN

# Maps each series in a response body to its output column.
SERIES_COLUMNS = {
    "prices": "price",
    "market_caps": "market_cap",
    "total_volumes": "total_volume",
}
RESPONSE_COLUMNS = ["response_id", "coin_id", "fetched_at"]
FETCH_ORDER = ["fetched_at", "response_id"]
DAILY_COLUMNS = [*COIN.quote_key, *SERIES_COLUMNS.values(), "response_id", "fetched_at"]

_DIAGNOSTIC_COLUMNS = ["http_status", "body"]
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}
# Valid timestamp range (years 1 to 9999) in epoch milliseconds.
_FIRST_TIME = -62_135_596_800_000
_LAST_TIME = 253_402_300_799_999


def bad_responses(charts: DataFrame) -> DataFrame:
    """Return the ``failed`` and ``malformed`` responses unchanged, plus a ``reason`` column."""
    return (
        _checked(charts).filter("reason IS NOT NULL").select(*charts.columns, "reason")
    )


def flatten_chart_points(charts: DataFrame) -> DataFrame:
    """Return one row per valid response and timestamp, keeping the last entry of each series."""
    series = _parse_valid_responses(charts).select(
        *RESPONSE_COLUMNS,
        F.posexplode(F.array(*SERIES_COLUMNS)).alias("list", "points"),
    )
    points = series.selectExpr(
        *RESPONSE_COLUMNS, "list", "posexplode(points) AS (place, point)"
    )
    agg_exprs = [
        finite_or_null(
            F.expr(f"max_by(point[1], if(list = {index}, place, NULL))")
        ).alias(name)
        for index, name in enumerate(SERIES_COLUMNS.values())
    ]
    point_at = F.expr("timestamp_millis(bigint(point[0])) AS point_at")
    return points.groupBy("response_id", point_at, "coin_id").agg(*agg_exprs)


def extract_daily_values(charts: DataFrame) -> DataFrame:
    """Return the latest positive value of each series per valid response and UTC day with a price.

    Each response is a single value of bounded size, so it is processed within its own row. This
    needs no shuffle or state, and works for both batch and streaming input.
    """
    return _explode_days(_parse_valid_responses(charts), "inline(price)")


def extract_daily_values_and_rejects(charts: DataFrame) -> DataFrame:
    """Combine the rows of ``extract_daily_values`` and ``bad_responses``, parsing bodies once."""
    validated = _checked(charts).select(
        *RESPONSE_COLUMNS,
        "reason",
        *(
            F.when(F.isnotnull("reason"), F.col(name)).alias(name)
            for name in _DIAGNOSTIC_COLUMNS
        ),
        *(
            F.when(F.isnull("reason"), F.col(f"lists.{name}")).alias(name)
            for name in SERIES_COLUMNS
        ),
    )
    exploded = _explode_days(
        validated, "inline_outer(price)", *_DIAGNOSTIC_COLUMNS, "reason"
    )
    return exploded.filter("reason IS NOT NULL OR quote_date IS NOT NULL")


def _explode_days(
    responses: DataFrame, explode_expr: str, *extra_columns: str
) -> DataFrame:
    daily_series = with_columns_evaluated_once(
        responses,
        **{SERIES_COLUMNS[name]: _last_value_per_day(name) for name in SERIES_COLUMNS},
    )
    daily_series = with_columns_evaluated_once(
        daily_series,
        caps=F.map_from_entries("market_cap"),
        volumes=F.map_from_entries("total_volume"),
    )
    return daily_series.selectExpr(
        *RESPONSE_COLUMNS, *extra_columns, "caps", "volumes", explode_expr
    ).selectExpr(
        "coin_id",
        "date_from_unix_date(day) AS quote_date",
        "value AS price",
        "try_element_at(caps, day) AS market_cap",
        "try_element_at(volumes, day) AS total_volume",
        "response_id",
        "fetched_at",
        *extra_columns,
    )


def fetched_quotes(charts: DataFrame) -> DataFrame:
    """Return one quote per coin and day, taken entirely from the latest response with a price."""
    return get_latest_per_key(
        extract_daily_values(charts), COIN.quote_key, by=FETCH_ORDER
    )


def _last_value_per_day(series_name: str) -> Column:
    """Return the latest positive ``value`` per ``day``, keeping the last entry on timestamp ties."""

    def to_sortable_struct(point: Column, position: Column) -> Column:
        day = F.floor(point[0] / (SECONDS_PER_DAY * 1000)).cast("int")
        return F.struct(point[0], position, day.alias("day"), point[1].alias("value"))

    def keep_first_per_day(sorted_points: Column) -> Column:
        deduplicated = F.filter(
            sorted_points,
            lambda p, i: ~F.get(sorted_points, i - 1)["day"].eqNullSafe(p["day"]),
        )
        return F.transform(
            deduplicated, lambda p: F.struct(*(p[f].alias(f) for f in ("day", "value")))
        )

    positive_points = F.filter(
        F.transform(series_name, to_sortable_struct),
        lambda point: is_positive(point["value"]),
    )
    latest_first = F.sort_array(positive_points, asc=False)
    # Wrap the sorted array in a one-element array so it can be referenced twice but sorted once.
    return F.transform(F.array(latest_first), keep_first_per_day)[0]


def _parse_valid_responses(charts: DataFrame) -> DataFrame:
    successful = charts.filter("http_status = 200")
    return (
        _checked(successful)
        .filter("reason IS NULL")
        .select(*RESPONSE_COLUMNS, "lists.*")
    )


def _checked(charts: DataFrame) -> DataFrame:
    # Spark's parser stops after the first JSON value and would ignore trailing text in the body.
    # The envelope forces it to parse through to the final null sentinel.
    envelope = F.concat(F.lit('{"items":['), "body", F.lit(",null]}"))
    series_fields = ", ".join(
        f"{name}: array<array<double>>" for name in SERIES_COLUMNS
    )
    schema = f"items array<struct<{series_fields}>>, unreadable string"
    parsed = with_columns_evaluated_once(
        charts, parsed=F.from_json(envelope, schema, _STRICT_JSON_OPTIONS)
    )

    is_valid_point = f"""(size(p) = 2 AND p[0] = rint(p[0])
        AND p[0] BETWEEN {_FIRST_TIME} AND {_LAST_TIME}) IS TRUE"""
    all_points_valid = " AND ".join(
        f"(forall(lists.{name}, p -> {is_valid_point}) IS NOT FALSE)"
        for name in SERIES_COLUMNS
    )
    reason = f"""CASE
        WHEN NOT http_status <=> 200 THEN 'failed'
        WHEN parsed.unreadable IS NULL AND size(parsed.items) = 2 AND get(parsed.items, 1) IS NULL
            AND lists IS NOT NULL AND {all_points_valid} THEN NULL
        ELSE 'malformed' END"""
    return parsed.withColumn("lists", F.get("parsed.items", 0)).withColumn(
        "reason", F.expr(reason)
    )
