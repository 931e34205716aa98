"""Read and write delimited files with a header, in the RFC 4180 dialect used by spreadsheets and pandas.

Spark's defaults lose data on these files: they trim whitespace, treat backslash as the escape character, split records
at quoted line breaks and read empty strings as null. The options used here make the round trip lossless.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from datalathe.functions.columns import quoted

MULTILINE_SETTING = "spark.datalathe.csv.multiline"
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark always reads an unquoted empty field as null. A custom null marker preserves a quoted "" as an empty string.
_UNUSED_NULL_MARKER = "\0null\0"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    separator: str = ",",
    multiline: bool = False,
) -> DataFrame:
    """Read delimited files with the given ``schema``. A malformed record fails the job.

    If the header has exactly the schema's column names, columns are matched by name in any order. Otherwise they are
    matched by position, and a schema column name in the wrong position raises ``ValueError``.

    ``multiline`` allows line breaks inside quoted fields. Such files are not splittable, so each is read by one task.
    The ``spark.datalathe.csv.multiline`` setting overrides this argument.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    multiline = spark.conf.get(MULTILINE_SETTING, str(multiline)).lower() == "true"
    schema_names = [name.lower() for name in struct_type.names]
    header_names = [name.lower() for name in read_header_names(spark, path, separator)]
    file_schema = struct_type
    if sorted(header_names) == sorted(schema_names):
        file_schema = StructType(
            [struct_type[schema_names.index(name)] for name in header_names]
        )
    elif any(
        name in schema_names and schema_names.index(name) != index
        for index, name in enumerate(header_names)
    ):
        raise ValueError(
            f"the header of {path} has {header_names}, but {schema_names} are declared"
        )
    reader = spark.read.schema(file_schema).options(**_CSV_OPTIONS)
    csv_df = reader.csv(
        path,
        sep=separator,
        multiLine=multiline,
        nullValue=_UNUSED_NULL_MARKER,
        mode="FAILFAST",
    )
    return csv_df.select(*map(quoted, struct_type.names))


def read_header_names(
    spark: SparkSession, path: str, separator: str = ","
) -> list[str]:
    """Return the column names from the header row."""
    return spark.read.options(**_CSV_OPTIONS).csv(path, sep=separator).columns


def write_csv(frame: DataFrame, path: str, separator: str = ",") -> None:
    """Write ``frame`` to a new directory of delimited files, each with a header."""
    frame.write.options(**_CSV_OPTIONS).csv(path, sep=separator)
