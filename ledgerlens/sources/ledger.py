"""Scans of the raw invoice ledger.

The raw ledger has eight columns and no key. It is always read with a declared
schema; header names (``Customer ID``, ``InvoiceDate``) become snake_case first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.sources.csv_files import read_csv_files, snake_case_names

RAW_SCHEMA = T.StructType(
    [
        T.StructField("invoice", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("customer_id", T.DoubleType()),
        T.StructField("country", T.StringType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

#: The typed base ledger: the raw columns with prices in cents, plus revenue and period.
BASE_SCHEMA = T.StructType(
    [
        T.StructField("invoice", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("price", T.DecimalType(10, 2)),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("revenue", T.DecimalType(20, 2)),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
    ]
)
BASE_COLUMNS = [f.name for f in BASE_SCHEMA.fields]


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to snake_case; names that become the same one are refused."""
    return df.toDF(*snake_case_names(df.columns))


def read_invoice_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw invoice lines from Parquet with the declared eight-column schema."""
    return normalize_columns(spark.read.schema(RAW_SCHEMA).parquet(path))


def read_ledger_csv(spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
    """Raw invoice lines from CSV exports with a header row and doubled quotes.

    Headers are matched by name and the declared types applied. With ``infer`` all columns are
    kept and their types guessed, for exploration: each file is then read in one task.
    """
    if infer:
        reader = spark.read.option("header", True).option("escape", '"').option("multiLine", True)
        return normalize_columns(reader.option("inferSchema", True).csv(path))
    return read_csv_files(spark, path, RAW_SCHEMA).drop("file")


def merge_ledger_exports(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Yearly CSV exports, each in a subfolder named by its year, as one stored raw ledger.

    Adds ``export_year``. Every exported line is a row, repeated ones too.
    """
    lines = read_csv_files(spark, f"{folder}/*", RAW_SCHEMA)
    year = F.element_at(F.split("file", "/"), -2).cast("int")
    lines.select(year.alias("export_year"), *RAW_COLUMNS).write.parquet(target)
    return spark.read.parquet(target)
