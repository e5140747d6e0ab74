"""Tests for reading CSV without a declared schema: null tokens, type inference and multiline records."""

import random

import pytest
from holdfast.session import session_setting
from holdfast.sources.datasets import (
    read_dataset,
    try_read_dataset,
    read_simple_csv,
    write_dataset,
)
from tests.support import assert_rows_equal, at, create_df


def test_infers_numeric_types_despite_null_tokens(spark, tmp_path):
    path = tmp_path / "raw.csv"
    lines = [
        "tenure,charge,big,total,note.x",
        "5,1e2,1,1d, a",
        'NA,None,,2,"x,""y"""',
        " 100,-.5,3000000000,inf,N/A",
    ]
    path.write_text("\n".join(lines))
    df = read_dataset(spark, str(path))
    assert [dtype for _, dtype in df.dtypes] == [
        "int",
        "double",
        "bigint",
        "string",
        "string",
    ]
    expected = [
        (5, 100.0, 1, "1d", " a"),
        (None, None, None, "2", 'x,"y"'),
        (100, -0.5, 3 * 10**9, "inf", None),
    ]
    assert_rows_equal(df, expected)


def test_csv_round_trip(spark, tmp_path):
    schema = "id int, note string, flag boolean, ts timestamp"
    df = create_df(
        spark, schema, [(1, 'two\n"lines"', True, at(0)), (2, "a\\", None, None)]
    )
    write_dataset(df, str(tmp_path), "csv")
    dataset = try_read_dataset(spark, str(tmp_path))
    assert dataset.num_rows == 2
    assert_rows_equal(dataset.rows, df)


def test_file_stays_splittable_despite_unescaped_quotes_and_multiline_sibling_file(
    spark, tmp_path
):
    (tmp_path / "large.csv").write_text(
        "id,note\n" + "".join(f'{n},5" disk\n' for n in range(1, 2_000))
    )
    (tmp_path / "two lines [%].csv").write_text('id,note\n0,"a\nb"\n')
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "4096"):
        df = read_simple_csv(spark, str(tmp_path))
        assert (
            df.filter("id > 0").selectExpr("spark_partition_id()").distinct().count()
            > 4
        )
        assert_rows_equal(df, [(0, "a\nb"), *[(n, '5" disk') for n in range(1, 2_000)]])


def test_multiline_records_with_unescaped_quotes_are_parsed_in_parallel(
    spark, split_up, tmp_path
):
    (tmp_path / "raw.csv").write_text(
        "size,note,spare\n" + '5" disk,"a\nb",3" disk\n' * 100_001
    )
    df = read_simple_csv(spark, str(tmp_path))
    assert_rows_equal(
        df.groupBy("size", "note").count(), [('5" disk', "a\nb", 100_001)]
    )
    assert df.selectExpr("spark_partition_id()").distinct().count() >= 2


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_reassembles_records_across_file_splits(spark, tmp_path, line_end):
    rng, path = random.Random(0), tmp_path / "raw.csv"

    def generate_field() -> tuple[str, str]:
        """Return a value and its CSV form: either unquoted (possibly with a literal quote) or quoted random text."""
        text = "".join(
            rng.choices(["x", ",", '"', "\n", "\n\n", " "], k=rng.randint(1, 8))
        )
        return rng.choice(
            [
                ('5" disk',) * 2,
                ("plain",) * 2,
                (text, '"' + text.replace('"', '""') + '"'),
            ]
        )

    long_value = "a line of a field that spans several blocks\n" * 200
    rows = [[generate_field() for _ in range(3)] for _ in range(600)] + [
        [(long_value, f'"{long_value}"'), generate_field(), generate_field()]
    ]
    rng.shuffle(rows)
    path.write_bytes(
        line_end.join(
            ["a,b,c", "", *[",".join(text for _, text in row) for row in rows]]
        ).encode()
    )
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "2000"):
        df = read_simple_csv(spark, str(path))
        assert df.selectExpr("spark_partition_id()").distinct().count() > 8
        assert_rows_equal(df, [[value for value, _ in row] for row in rows])
    if line_end == "\n":
        assert_rows_equal(
            df, spark.read.csv(str(path), header=True, multiLine=True, escape='"')
        )


def test_handles_partition_columns_multiline_header_and_unterminated_quote(
    spark, tmp_path
):
    (tmp_path / "region=north").mkdir()
    (tmp_path / "region=north" / "raw.csv").write_text(
        'id,"two\nlines"\n1,x\n2,"open\nto the end'
    )
    df = read_simple_csv(spark, str(tmp_path))
    assert df.columns == ["id", "two\nlines", "region"]
    assert_rows_equal(df, [(1, "x", "north"), (2, "open\nto the end", "north")])
