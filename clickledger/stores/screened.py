"""A table of accepted rows and a quarantine table of rejected rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class ScreenedTables:
    """Two Parquet tables, ``outcome=accepted`` and ``outcome=rejected``, under one folder.

    A single job writes both, so the input is computed once and each row goes to exactly one table.
    """

    spark: SparkSession
    path: str
    accepted_schema: StructType
    rejected_schema: StructType

    @classmethod
    def write(
        cls,
        df: DataFrame,
        path: str,
        accepted: tuple[str, ...],
        rejected: tuple[str, ...],
    ) -> "ScreenedTables":
        """Write each table's columns to a new folder, rejecting rows with a non-null ``reason``."""

        def build_column_expr(name: str) -> str:
            if_rejected = name if name in rejected else "NULL"
            if_accepted = name if name in accepted else "NULL"
            return f"nvl2(reason, {if_rejected}, {if_accepted}) AS {name}"

        outcome_expr = "nvl2(reason, 'rejected', 'accepted') AS outcome"
        column_exprs = map(build_column_expr, dict.fromkeys(accepted + rejected))
        df.selectExpr(*column_exprs, outcome_expr).write.partitionBy("outcome").parquet(
            path
        )
        schemas = (df.select(*columns).schema for columns in (accepted, rejected))
        return cls(df.sparkSession, path, *schemas)

    def accepted(self) -> DataFrame:
        return self._read("accepted", self.accepted_schema)

    def rejected(self) -> DataFrame:
        return self._read("rejected", self.rejected_schema)

    def _read(self, outcome: str, schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(
            StructType(list(schema)).add("outcome", "string")
        )
        return (
            reader.parquet(self.path).filter(f"outcome = '{outcome}'").drop("outcome")
        )
