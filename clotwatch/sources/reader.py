"""Typed reads of the sources.

A source location is a folder holding one Parquet dataset per table
(``<location>/<table>.parquet``). Every read applies the declared schema, so
column pruning and pushed filters reach the scan and a type mismatch fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clotwatch.sources.schemas import COLUMNS, SCHEMAS, TABLES


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def check_columns(spark: SparkSession, location: str, name: str) -> None:
    """Fail when a source lacks declared columns, which a read with a schema would fill with NULLs."""
    found = {c.lower() for c in spark.read.parquet(table_path(location, name)).columns}
    missing = [c for c, _ in COLUMNS[name] if c.lower() not in found]
    if missing:
        raise ValueError(f"{table_path(location, name)} lacks the columns {', '.join(missing)}")


def read_table(spark: SparkSession, location: str, name: str, *, checked: bool = False) -> DataFrame:
    """Read one source with its declared schema; ``checked`` skips a column check already done."""
    if name not in SCHEMAS:
        raise KeyError(f"unknown source table {name!r}; known: {', '.join(TABLES)}")
    if not checked:
        check_columns(spark, location, name)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(location, name))


def live(df: DataFrame, flag: str = "count") -> DataFrame:
    """Keep live fact rows (flag = 1) or current dimension versions."""
    return df.where(F.col(flag) == 1)


#: Tables whose columns were checked, by application and path: once is enough for the jobs of a session.
_CHECKED: set[tuple[str, str]] = set()


class Sources:
    """Lazy, typed access to the twelve sources of one location.

    Attribute access (``src.lab_results``) reads the table on first use; each
    attribute is a fresh logical plan, so Catalyst prunes columns per use.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        key = (self.spark.sparkContext.applicationId, table_path(self.location, name))
        df = read_table(self.spark, self.location, name, checked=key in _CHECKED)
        _CHECKED.add(key)
        return df

    def patient_rows(self, name: str) -> DataFrame:
        """Rows of a patient-keyed table for a use grouped by that table's own patient key.

        All rows here; a patient-scoped view cuts them to its patients.
        """
        return self.table(name)


# Facts whose per-patient features depend only on the patient's own rows.
PATIENT_SCOPED_TABLES = ("patients", "diagnosis_events", "lab_results", "vitals", "encounters", "staging",
                         "med_admins", "med_events")


class PatientScopedSources(Sources):
    """Sources whose patient-keyed facts keep only the rows of a set of patients.

    Each such read is left-semi-joined to the patient keys right at the scan,
    so every later window filter and aggregate runs over those patients only.
    Spark broadcasts the keys while they are few and shuffles both sides
    otherwise. Tables joined by other keys (orders reached through an
    administration, plans, dimensions) are left whole, except where a stage
    asks for ``patient_rows``.
    """

    def __init__(self, base: Sources, patients: DataFrame, tables=PATIENT_SCOPED_TABLES):
        super().__init__(base.spark, base.location)
        self._base = base
        self._keys = patients.select(F.bitwise_not("patient_durable_key").alias("_scope_key"))
        self._tables = frozenset(tables)

    def table(self, name: str) -> DataFrame:
        df = self._base.table(name)
        return self._cut(df) if name in self._tables else df

    def patient_rows(self, name: str) -> DataFrame:
        return self._cut(self._base.patient_rows(name))

    def _cut(self, df: DataFrame) -> DataFrame:
        # The complement is as unique as the key. Partitioning by it does not pass for partitioning by
        # patient, so later aggregates combine rows before their own shuffle.
        return df.join(self._keys, F.bitwise_not(df["patient_durable_key"]) == self._keys["_scope_key"], "left_semi")


class KeptPatientSources(PatientScopedSources):
    """Patient-scoped sources for several jobs: each cut fact is written once, and later reads find only its rows.

    ``kept`` is a fresh folder that every executor can reach.
    """

    def __init__(self, base: Sources, patients: DataFrame, kept: str, tables=PATIENT_SCOPED_TABLES):
        super().__init__(base, patients, tables)
        self._kept = Sources(base.spark, kept)
        self._written: set[str] = set()

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            return self._base.table(name)
        if name not in self._written:
            super().table(name).write.parquet(table_path(self._kept.location, name))
            self._written.add(name)
        return self._kept.table(name)

    def patient_rows(self, name: str) -> DataFrame:
        return self.table(name) if name in self._tables else super().patient_rows(name)
