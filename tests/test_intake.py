import os

import pytest
from pyspark.sql.functions import col

from riskloom.errors import SchemaError
from riskloom.plans.audit import audit_cohort_report
from riskloom.sources.files import Location
from riskloom.sources.outputs import Report
from riskloom.sources.tables import read_table
from tests.tables import make_record, write_tables


def test_audit_report_contains_findings_and_rules(spark, tmp_path, output_dir):
    cohort = [
        make_record(1, age=0.5, smoking_history="No Info"),
        make_record(2, age=0.5, smoking_history="No Info"),
        make_record(3, 0),
        make_record(4, 1),
        make_record(5, gender="Other"),
    ]
    audit_cohort_report(spark, write_tables(tmp_path, cohort=cohort), output_dir)
    report = Report(Location(spark, output_dir), "audit").read()
    assert report["validation_status"] == "PASSED"
    assert report["rules"]["ranges"]["bmi"] == [10, 100]
    assert report["findings"]["duplicates"] == {
        "duplicate_records": 1,
        "duplicate_pct": 20,
    }
    assert report["findings"]["infants"]["infant_records"] == 2
    assert report["findings"]["label_conflicts"] == {
        "conflict_groups": 1,
        "conflict_rows": 2,
    }
    assert report["findings"]["class_balance"]["imbalance_ratio"] == 4


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        (
            lambda df: df.withColumnRenamed("bmi", "mass"),
            r"missing: \['bmi'\], unexpected: \['mass'\]",
        ),
        (lambda df: df.select(*reversed(df.columns)), "in this order"),
        (lambda df: df.withColumn("age", col("age").cast("string")), "age is string"),
    ],
)
def test_audit_raises_on_schema_mismatch(spark, tiny_dir, tmp_path, change, complaint):
    change(read_table(spark, tiny_dir, "cohort")).write.parquet(
        str(tmp_path / "cohort.parquet")
    )
    with pytest.raises(SchemaError, match=complaint):
        audit_cohort_report(spark, str(tmp_path))
