import csv
import itertools
import math

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featurelab.functions.csv_fields import split_record, unquote
from featurelab.runtime.bounded import create_local_df
from featurelab.sources.corpus_files import read_corpus, write_corpus
from featurelab.sources.csv_files import read_csv, read_written_csv, write_csv
from tests.support import collect_sorted_rows, settings


def _generate_all_strings(alphabet, max_length):
    lengths = range(1, max_length + 1)
    return [
        "".join(chars)
        for n in lengths
        for chars in itertools.product(alphabet, repeat=n)
    ]


def _parse_fields_strictly(line):
    try:
        (fields,) = csv.reader([line], strict=True)
    except csv.Error:
        return None
    return fields if len(fields) == 3 else None


def test_split_record_matches_strict_csv_parser(spark):
    lines = _generate_all_strings('a," ', 7)
    df = create_local_df(spark, [(line,) for line in lines], "line string")
    parsed_df = df.select("line", F.transform(split_record(F.col("line"), 3), unquote))
    assert dict(parsed_df.collect()) == {
        line: _parse_fields_strictly(line) for line in lines
    }


def test_csv_round_trip_preserves_strings_and_double_precision(spark, tmp_path):
    texts = _generate_all_strings('a,"\r\n \\#\t', 4) + [
        "NA",
        "null",
        "007",
        "\ufeff",
        "\x00",
        "ñ😀",
    ]
    numbers = itertools.cycle(
        [0.1 + 0.2, -1e-310, 1.7976931348623157e308, math.inf, None]
    )
    rows = [
        (text, number, key) for key, (text, number) in enumerate(zip(texts, numbers))
    ]
    df = create_local_df(spark, rows, "first string, x double, id int")
    df = df.withColumn("last", F.col("first"))
    write_csv(df, f"{tmp_path}/csv")
    loaded_df = read_written_csv(spark, f"{tmp_path}/csv", df.schema)
    assert collect_sorted_rows(loaded_df, "id") == collect_sorted_rows(df, "id")

    stdlib_texts = []
    for part in tmp_path.glob("csv/*.csv"):
        with part.open(newline="", encoding="utf-8") as file:
            stdlib_texts += [row["last"] for row in csv.DictReader(file, strict=True)]
    assert sorted(stdlib_texts) == sorted(texts)


def test_missing_values_are_written_as_empty_fields(spark, tmp_path):
    df = create_local_df(
        spark, [(1, "", math.nan, None)], "id int, a string, b double, c string"
    )
    write_csv(df.coalesce(1), f"{tmp_path}/csv")
    assert [part.read_text() for part in tmp_path.glob("csv/*.csv")] == [
        "id,a,b,c\n1,,,\n"
    ]


def test_schema_is_inferred_from_all_values(spark, tmp_path):
    lines = ["id,with gap,price.eur,note", '1,NA,1e2,"a,""b"""', "2,3,.5,4"]
    (tmp_path / "a.csv").write_text("\r\n".join(lines))
    df = read_csv(spark, str(tmp_path))
    assert [data_type for _, data_type in df.dtypes] == [
        "bigint",
        "double",
        "double",
        "string",
    ]
    assert collect_sorted_rows(df) == [(1, None, 100, 'a,"b"'), (2, 3, 0.5, "4")]


def test_value_violating_declared_schema_raises(spark, tmp_path):
    (tmp_path / "a.csv").write_text("age\n30\nthirty\n")
    with pytest.raises(SparkRuntimeException, match="column age holds 'thirty'"):
        read_csv(spark, str(tmp_path), StructType.fromDDL("age double")).collect()


def test_quoted_newlines_require_multi_line_option(spark, tmp_path):
    (tmp_path / "a.csv").write_text('note,age\n"two\nlines",30\n')
    assert collect_sorted_rows(read_csv(spark, str(tmp_path), multi_line=True)) == [
        ("two\nlines", 30)
    ]
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path))


def test_corpus_round_trips_across_multiple_files_and_partitions(spark, tmp_path):
    edge_cases = [
        "\ufeffmarked",
        "",
        "  ",
        "a\r\nb",
        None,
        "\tÑ😀\u2028\x85\x0b",
        "same",
        "same",
        "",
    ]
    texts = (
        edge_cases
        + [f"line {number} " * (number % 9) for number in range(500)]
        + edge_cases
    )
    df = create_local_df(spark, list(enumerate(texts))[::-1], "id bigint, text string")
    write_corpus(df, f"{tmp_path}/corpus", "id", files=12)
    assert len(list(tmp_path.glob("corpus/part-*"))) == 12
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        loaded_rows = collect_sorted_rows(read_corpus(spark, f"{tmp_path}/corpus"))
    assert loaded_rows == list(
        enumerate(t.replace("\r\n", "  ") for t in texts if t is not None)
    )


def test_corpus_files_are_ordered_by_name_not_size(spark, tmp_path):
    files = {"a b": "0\n", "a!": "1\n2", "a+": "3\n", "b": "", "c": "4\n5\n6\n"}
    for name, content in files.items():
        (tmp_path / name).write_text(content)
    assert collect_sorted_rows(read_corpus(spark, str(tmp_path))) == [
        (n, str(n)) for n in range(7)
    ]
