"""The library's default definitions for SQL-only users.

The `.sql` files in this package are plain Spark SQL and can also be run with `spark-sql -i` or in a notebook.
"""

import re
from collections.abc import Mapping
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from bounceback.sources.records import SourceTables

# Source tables used by each rule file. The modelling rules depend on the other two files.
RULE_FILES = {
    "cohort": ("admissions", "diagnoses_icd"),
    "feature": ("prescriptions", "labevents"),
    "modelling": ("patients", "gem", "code_map", "comorbidity_rules"),
}


def read_rules_sql(name: str) -> str:
    """Read the SQL script for an entry in `RULE_FILES`."""
    return (
        resources.files(__name__)
        .joinpath(f"{name}_rules.sql")
        .read_text(encoding="utf-8")
    )


def run_script(
    spark: SparkSession, script: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run statements separated by end-of-line semicolons, binding `:name` parameters, and return the last result."""
    statements = [
        sql
        for sql in re.split(r";[ \t\r]*$", script, flags=re.MULTILINE)
        if sql.strip()
    ]
    if not statements:
        raise ValueError("The script holds no statement")
    return [spark.sql(statement, dict(parameters or {})) for statement in statements][
        -1
    ]


def load_rules(spark: SparkSession, source_tables: SourceTables, *names: str) -> None:
    """Register the named `RULE_FILES` (all by default) and their source tables in this session."""
    for name in names or RULE_FILES:
        source_tables.register_views(RULE_FILES[name])
        run_script(spark, read_rules_sql(name))
