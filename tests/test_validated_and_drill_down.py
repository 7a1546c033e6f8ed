"""Validated publishing, drill-down reports and lineage of sales figures."""

from collections import Counter

import pytest

from ledgerlake.operators import reporting as ops
from ledgerlake.plans import lineage, lineage_sql, quality, reporting, reporting_sql, validated, validated_sql
from ledgerlake.plans.metadata import MetadataLogs
from ledgerlake.plans.warehouse import build_models, stored_staging
from ledgerlake.operators import validation
from ledgerlake.sources.store import TableStore
from ledgerlake.sources.tables import read_table
from tests.compare import assert_same, duckdb_over, rows_of_spark

JOBS = {
    "publish_validated": (validated.publish_validated, validated_sql.PUBLISH_VALIDATED_SQL),
    "trace_gmv_to_files": (lineage.trace_gmv_to_files, lineage_sql.TRACE_GMV_TO_FILES_SQL),
    "sales_cube": (reporting.sales_cube, reporting_sql.SALES_CUBE_SQL),
    "products_bought_together": (reporting.products_bought_together, reporting_sql.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "city_directory": (reporting.city_directory, reporting_sql.CITY_DIRECTORY_SQL),
}


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_equals_reference_sql(spark, request, name, folder):
    tables = request.getfixturevalue(folder)
    job, sql = JOBS[name]
    assert_same(job(spark, tables), duckdb_over(tables), sql)


def test_published_rows_pass_the_suite(spark, odd, tmp_path):
    checked, published = TableStore(spark, f"{tmp_path}/checked"), TableStore(spark, f"{tmp_path}/published")
    logs = MetadataLogs(spark, f"{tmp_path}/meta")
    logs.create_if_absent()
    validated.publish(stored_staging(spark, odd, "validated"), checked, published, logs)
    good = {t: validation.passing(checked.read(t)) for t in validation.RECORDS}
    assert quality.run_suite(good)[1]
    for name, model in build_models(good).items():
        assert Counter(rows_of_spark(published.read(name))) == Counter(rows_of_spark(model)), name
    assert [(r.job_name, r.status) for r in logs.read("audit_jobs").collect()] == [("publish_validated", "SUCCESS")]


def test_city_spellings_share_one_name(spark):
    # Customers made up for the test.
    rows = [("SP", "São Paulo")] * 3 + [(" sp", "sao  paulo "), ("SP", "SAO PAULO"), ("RJ", "Sao Paulo"), ("SP", " "), ("SP", None), ("", "Røros"), (None, "Roros")]
    customers = spark.createDataFrame(rows, "customer_state string, customer_city string")
    found = {(r.customer_state, r.customer_city): (r.state, r.city) for r in ops.city_directory(customers).collect()}
    assert found == {
        ("SP", "São Paulo"): ("SP", "São Paulo"),
        (" sp", "sao  paulo "): ("SP", "São Paulo"),
        ("SP", "SAO PAULO"): ("SP", "São Paulo"),
        ("RJ", "Sao Paulo"): ("RJ", "Sao Paulo"),
        ("", "Røros"): (None, "Røros"),
        (None, "Roros"): (None, "Roros"),
    }
