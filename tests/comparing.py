"""Compare a DataFrame with expected rows, ignoring row order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

TOLERANCE = 1e-7


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name, actual_col, expected_col in zip(
        actual.column_names,
        _sort_table(actual).columns,
        _sort_table(expected).columns,
        strict=True,
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=TOLERANCE,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            mismatch = next(
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            )
            raise AssertionError(
                f"{name} is {mismatch[0]!r} instead of {mismatch[1]!r}"
            )


def assert_rows(df, expected_rows) -> None:
    """Assert that the DataFrame contains exactly the expected tuples, within floating-point tolerance."""
    actual = df.toArrow()
    columns = list(zip(*expected_rows)) or [()] * actual.num_columns
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, actual.schema, strict=True)
    ]
    assert_tables_equal(actual, pa.table(arrays, actual.column_names))


def assert_same(actual_df, expected_df) -> None:
    """Assert that both DataFrames contain the same rows, comparing only the columns of ``actual_df``."""
    assert_tables_equal(
        actual_df.toArrow(), expected_df.select(*actual_df.columns).toArrow()
    )
