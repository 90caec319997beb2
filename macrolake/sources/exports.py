"""CSV exports for end users and dashboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from macrolake.sources.folders import StagedOutput

# RFC 4180: quotes are escaped by doubling, and leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


class CsvExport:
    """A CSV export at a fixed `path`, replaced only after the new export is fully written."""

    def __init__(self, spark: SparkSession, location: str, name: str):
        self._spark = spark
        self._output = StagedOutput(spark, location, f"exports/{name}")
        self.path = self._output.path

    def publish(self, df: DataFrame, *order_by: str) -> None:
        """Write `df` globally sorted by `order_by`, with part file names following that order."""
        self._output.replace(df.orderBy(*order_by).write.options(**_CSV_OPTIONS).csv)

    def read(self, schema: StructType | str, multi_line: bool = False) -> DataFrame:
        """Read the export. `multi_line` allows newlines in fields but uses one task per file."""
        reader = self._spark.read.schema(schema).options(**_CSV_OPTIONS)
        return reader.csv(self.path, mode="FAILFAST", multiLine=multi_line)
