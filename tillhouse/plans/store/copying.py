"""Copy the operational tables into a typed snapshot."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, zeroifnull
from pyspark.sql.types import (
    CharType,
    DecimalType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    VarcharType,
)

from tillhouse.model import MONEY_TOTAL_TYPE, SCHEMAS
from tillhouse.operators.merging import union_all
from tillhouse.sources.database import Database
from tillhouse.sources.snapshots import open_draft, read_snapshot

DATABASE_TABLES = (
    "products",
    "categories",
    "category_product",
    "shop_orders",
    "order_product",
)

_KEY_COLUMNS = ("id", "order_id", "product_id", "category_id")
_VALUE_COLUMNS = ("price", "quantity")
_KEY_TOTAL_TYPE = "decimal(38,0)"

# Compatible source types for each declared type. Floating-point prices are rounded to cents.
_ACCEPTED_TYPES = {
    LongType: IntegralType,
    DecimalType: NumericType,
    StringType: (StringType, VarcharType, CharType),
    TimestampNTZType: TimestampNTZType,
}


class SchemaMismatch(ValueError):
    """Raised when a source table's columns or types don't match its declared schema."""


def conform_to_schema(name: str, df: DataFrame) -> DataFrame:
    """Cast a table to its declared schema, or raise ``SchemaMismatch`` listing every mismatch."""
    expected_schema = StructType.fromDDL(SCHEMAS[name])
    actual_types = {column.name: column.dataType for column in df.schema}
    errors = [
        f"unexpected column {column}"
        for column in actual_types
        if column not in expected_schema.names
    ]
    for column in expected_schema:
        actual_type = actual_types.get(column.name)
        if actual_type is None:
            errors.append(f"missing column {column.name}")
        elif not isinstance(actual_type, _ACCEPTED_TYPES[type(column.dataType)]):
            expected_type = column.dataType.simpleString()
            errors.append(
                f"{column.name} is {actual_type.simpleString()}, not {expected_type}"
            )
    if errors:
        raise SchemaMismatch(f"Table {name}: {'; '.join(errors)}.")
    return df.select(
        *(col(column.name).cast(column.dataType) for column in expected_schema)
    )


def control_totals(name: str, df: DataFrame) -> DataFrame:
    """Return one row of control totals for reconciling a copied table with its source."""

    def sum_columns(values: list[Column], data_type: str) -> Column:
        sums = (zeroifnull(F.sum(value.cast(data_type))) for value in values)
        return sum(sums, lit(0)).cast(data_type)

    def get_existing_columns(columns: tuple[str, ...]) -> list[Column]:
        return [col(column) for column in columns if column in df.columns]

    string_lengths = [
        length(column) for column, data_type in df.dtypes if data_type == "string"
    ]
    max_created_at = F.max("created_at") if "created_at" in df.columns else lit(None)
    return df.agg(
        lit(name).alias("table_name"),
        count("*").alias("row_count"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        sum_columns(get_existing_columns(_KEY_COLUMNS), _KEY_TOTAL_TYPE).alias(
            "key_sum"
        ),
        sum_columns(get_existing_columns(_VALUE_COLUMNS), MONEY_TOTAL_TYPE).alias(
            "value_sum"
        ),
        sum_columns(string_lengths, "bigint").alias("text_chars"),
        max_created_at.cast("timestamp_ntz").alias("latest"),
    )


def database_snapshot(
    spark: SparkSession,
    source: str | None = None,
    target: str | None = None,
    database: Database | None = None,
    user_database: Database | None = None,
) -> DataFrame:
    """Copy the five shop tables into one typed snapshot, and return the copy's control totals.

    Tables are read from ``database`` if given, otherwise from the files in ``source``. Users are
    stored in a separate database; pass ``user_database`` to copy them too, without passwords.
    """
    if database:
        source_tables = {name: database.read(spark, name) for name in DATABASE_TABLES}
    elif source:
        shop = read_snapshot(spark, source)
        # Read with the files' own schemas, since applying the declared ones could hide a mismatch.
        source_tables = {
            name: spark.read.parquet(*shop.tables[name].folders.values())
            for name in DATABASE_TABLES
        }
    else:
        raise ValueError("Name a database or a source folder to copy from.")
    if user_database:
        source_tables["shop_users"] = user_database.read(spark, "shop_users").drop(
            "password"
        )
    draft = open_draft(spark, target)
    draft.write(
        **{name: conform_to_schema(name, df) for name, df in source_tables.items()}
    )
    snapshot = draft.commit()
    return union_all(*(control_totals(name, snapshot[name]) for name in source_tables))
