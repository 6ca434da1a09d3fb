"""Strict schema validation: compare inferred column names and types with the declared schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.dates import parse_date
from tallyweave.functions.extract_names import HEADERS, SEPARATOR
from tallyweave.functions.numbers import NUMBER
from tallyweave.functions.text import matches, text_array
from tallyweave.plans.deliveries.files import FILE_KEY, classify_files
from tallyweave.plans.deliveries.scan import split_text_lines
from tallyweave.sources.extracts import DECLARED_TYPES

# Bit flags for the types a field can be parsed as, narrowest first. Any field is a valid string.
TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "date": 8}


def build_schema_report(files: DataFrame) -> DataFrame:
    """Return one row per extract and column, with the expected and actual name and type.

    Types are inferred for all files in a single pass: each field gets a bitmask of compatible
    types, and a column's masks are combined with bitwise AND in the task that read the file.
    """
    extracts = classify_files(files).filter("kind <> 'ignored'")
    lines = extracts.select(
        *FILE_KEY, "kind", F.posexplode(split_text_lines()).alias("line_index", "line")
    )
    is_header = F.col("line_index") == 0
    fields = F.split("line", SEPARATOR)
    actual_fields = F.when(F.col("line") != "", fields).otherwise(F.array())
    null_padding = F.array_repeat(
        F.lit(None), len(DECLARED_TYPES) - F.size(actual_fields)
    )
    padded_fields = F.when(is_header, F.concat(actual_fields, null_padding)).otherwise(
        actual_fields
    )

    field = F.col("field")
    inferred_columns = (
        lines.select("*", F.posexplode(padded_fields).alias("index", "field"))
        .groupBy(*FILE_KEY, "kind", "index", F.when(is_header, field).alias("name"))
        .agg(
            F.bit_and(
                F.when(~is_header & (field != ""), _compatible_type_mask(field))
            ).alias("fits")
        )
        .groupBy(*FILE_KEY, "kind", "index")
        .agg(F.max("name").alias("actual_name"), F.bit_and("fits").alias("fits"))
        .filter(f"actual_name IS NOT NULL OR index < {len(DECLARED_TYPES)}")
    )
    expected_header = F.when(
        F.col("kind").isin("movement", "undated"), HEADERS["movement"]
    )
    narrowest_type = F.coalesce(
        *(
            F.when(F.expr(f"(fits & {bit}) > 0"), name)
            for name, bit in TYPE_BITS.items()
        ),
        F.lit("string"),
    )
    return inferred_columns.select(
        *FILE_KEY,
        (F.col("index") + 1).alias("column_no"),
        F.get(
            F.split(expected_header.otherwise(HEADERS["opening"]), SEPARATOR), "index"
        ).alias("expected_name"),
        F.get(text_array(DECLARED_TYPES), "index").alias("expected_type"),
        "actual_name",
        F.when(F.isnotnull("actual_name"), narrowest_type).alias("actual_type"),
    ).withColumn(
        "conforms",
        F.expr("(actual_name = expected_name AND actual_type = expected_type) IS TRUE"),
    )


def _compatible_type_mask(field: Column) -> Column:
    def build_mask(*type_names: str) -> int:
        return sum(TYPE_BITS[name] for name in type_names)

    in_int_range = field.try_cast("bigint").between(-(2**31), 2**31 - 1)
    numeric_mask = (
        F.when(field.contains("."), build_mask("double"))
        .when(in_int_range, build_mask("int", "bigint", "double"))
        .otherwise(build_mask("bigint", "double"))
    )
    return (
        F.when(matches(field, NUMBER), numeric_mask)
        .when(parse_date(field, "yyyy-MM-dd").isNotNull(), build_mask("date"))
        .otherwise(0)
    )
