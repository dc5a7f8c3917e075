"""Compare each report expressible in SQL with its reference query, on regular and edge-case tables."""

import pyarrow as pa
import pytest

from clickweir.plans import intake
from tests.helpers import assert_rows, records, run_sql

pytestmark = pytest.mark.slow


@pytest.fixture(params=["small_tables", "awkward_tables"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def columns(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "time" if pa.types.is_timestamp(field.type) else str(field.type))
        for field in table.schema
    ]


def test_date_table_summary_matches_reference_sql(spark, data_dir):
    summary = intake.event_date_table_load(spark, data_dir)

    assert_rows(
        summary.drop("stored_files"),
        records(run_sql(data_dir, intake.DATE_SUMMARY_SQL)),
    )
    assert set(records(summary.select("stored_files"))) == {(1,)}
