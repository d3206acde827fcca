"""Tests for reading and writing extracts. All records, including malformed ones, are synthetic."""

import csv

import pytest
from pyspark.errors import AnalysisException

from casetally.plans.extracts import extract_report, get_quarantine_table
from casetally.plans.intake import export_year_table
from casetally.sources.extracts import read_extract, write_delimited_text
from tests.support import make_df, get_physical_plan, collect_sorted_rows, settings

HEADER = "case_id;opened_on;closed_on;status;segment;region;amount"


def deliver(path, lines, line_end="\r\n"):
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(line_end.join(lines).encode("cp1250"))
    return str(path)


def read_sheet(directory):
    (path,) = directory.glob("*.csv")
    with path.open(encoding="cp1250", newline="") as csv_file:
        return list(csv.reader(csv_file, delimiter=";"))


def test_decodes_windows_1250_by_default(spark, tmp_path):
    (tmp_path / "towns.csv").write_bytes(
        bytes.fromhex("a3f3649f3b506c7a65f23b4779f572")
    )
    towns = read_extract(spark, str(tmp_path), "a STRING, b STRING, c STRING")
    assert collect_sorted_rows(towns) == [("Łódź", "Plzeň", "Győr", None)]


@pytest.mark.parametrize("encoding", ["windows-1250", "iso-8859-2", "utf-8"])
def test_decoding_matches_python_for_every_byte(spark, tmp_path, encoding):
    line = "Łódź".encode(encoding) + bytes(
        byte for byte in range(256) if byte not in b"\n|"
    )
    (tmp_path / "bytes.csv").write_bytes(line)
    df = read_extract(spark, str(tmp_path), "text STRING", sep="|", encoding=encoding)
    assert collect_sorted_rows(df) == [(line.decode(encoding, "replace"), None)]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_parses_quoted_fields_and_skips_headers_and_empty_lines(
    spark, tmp_path, line_end
):
    lines = [HEADER, '"1";2024-02-29;; open ;"a;""b""";"";-0.5', "", HEADER, ";;;;;;"]
    assert collect_sorted_rows(
        read_extract(spark, deliver(tmp_path / "a.csv", lines, line_end))
    ) == [
        (None,) * 8,
        (1, "2024-02-29", None, " open ", 'a;"b"', None, "-0.50", None),
    ]


def test_malformed_records_retain_parseable_fields(spark, tmp_path):
    expected_by_line = {
        "2;not-a-date;1": (2, None, "1.00"),
        "3;2023-02-29;1": (3, None, "1.00"),
        "4;2024-1-5;1": (4, None, "1.00"),
        "4;0000-01-01;1": (4, None, "1.00"),
        "5;2024-01-05;0.125": (5, "2024-01-05", None),
        "6;2024-01-05;1e3": (6, "2024-01-05", None),
        "7;2024-01-05;" + "9" * 17: (7, "2024-01-05", None),
        "8.0;2024-01-05;1": (None, "2024-01-05", "1.00"),
        "9" * 20 + ";;": (None, None, None),
        "10;2024-01-05": (10, "2024-01-05", None),
        "11;2024-01-05;1;": (11, "2024-01-05", "1.00"),
        "12" + ";" * 50_000: (12, None, None),
        '13;;"' + '""x' * 50_000 + '"': (13, None, None),
        " ": (None, None, None),
    }
    path = deliver(tmp_path / "bad.csv", expected_by_line)
    df = read_extract(
        spark, path, "case_id BIGINT, opened_on DATE, amount DECIMAL(18,2)"
    )
    assert {row[3]: row[:3] for row in collect_sorted_rows(df)} == expected_by_line


def test_large_file_is_split_into_partitions_and_each_line_parsed_once(spark, tmp_path):
    path = deliver(tmp_path / "large.csv", [f"{n};;;open;;Łódź;" for n in range(5_000)])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 10_000}):
        valid_df = read_extract(spark, path).filter(
            "_corrupt_record IS NULL AND region = 'Łódź'"
        )
        assert valid_df.rdd.getNumPartitions() > 5
        assert collect_sorted_rows(valid_df, "case_id") == [(n,) for n in range(5_000)]
    assert get_physical_plan(valid_df).count("regexp_extract_all") == 1


def test_parquet_columns_match_by_name(spark, tmp_path):
    old_path = str(tmp_path / "old")
    new_path = str(tmp_path / "new")
    make_df(
        spark, "status STRING, extra INT, case_id BIGINT", [("open", 0, 1)]
    ).write.parquet(old_path)
    make_df(spark, "case_id BIGINT, channel STRING", [(2, "post")]).write.parquet(
        new_path
    )
    schema = "case_id BIGINT, status STRING, channel STRING"
    assert collect_sorted_rows(
        read_extract(spark, [old_path, new_path], schema, "parquet")
    ) == [
        (1, "open", None),
        (2, None, "post"),
    ]


@pytest.mark.parametrize(
    "options", [{"fmt": "xlsx"}, {"sep": "||"}, {"encoding": "shift_jis"}]
)
def test_rejects_unsupported_read_options(spark, tmp_path, options):
    with pytest.raises(ValueError):
        read_extract(spark, deliver(tmp_path / "a.csv", [HEADER]), **options)


def test_export_round_trips_through_csv_reader(spark, tmp_path):
    texts = [
        "Łódź",
        " padded ",
        "a;b",
        'say "no"',
        "two\nlines",
        "back\\slash",
        "€ ¡ 語 😀",
    ]
    df = make_df(spark, "`název` STRING, n INT", [(text, 1) for text in [*texts, None]])
    write_delimited_text(df.coalesce(1), str(tmp_path / "sheet"))
    first_column = [row[0] for row in read_sheet(tmp_path / "sheet")]
    assert first_column == ["název", *texts[:-1], "€ ? ? ?", ""]


def test_year_table_export_matches_returned_rows_and_rejects_overwrite(
    spark, awkward_dir, tmp_path
):
    df = export_year_table(spark, awkward_dir, str(tmp_path / "sheet"))
    expected_rows = [
        ["" if value is None else str(value) for value in row]
        for row in collect_sorted_rows(df)
    ]
    assert read_sheet(tmp_path / "sheet") == [df.columns, *expected_rows]
    with pytest.raises(AnalysisException, match="already exists"):
        write_delimited_text(df, str(tmp_path / "sheet"))


def test_extract_report_quarantines_audits_and_publishes(spark, tmp_path):
    well_formed_lines = [
        "1;2024-01-05;2024-01-15;approved;private;Plzeň;10.10",
        "1;2024-01-06;2024-01-01;declined;private;Plzeň;0.20",
        "2;2024-01-07;2024-01-09;open;private;;",
        "3;;;open;private;Plzeň;5",
    ]
    deliver(tmp_path / "in" / "a.csv", [HEADER, *well_formed_lines, "Počet řádků: 4"])
    output_dir = str(tmp_path / "out")
    assert collect_sorted_rows(
        extract_report(spark, str(tmp_path / "in"), output_dir)
    ) == [
        ("2024-01-01", None, 1, None, 0, None),
        ("2024-01-01", "Plzeň", 2, 10.30, 1, 10.0),
    ]
    assert collect_sorted_rows(get_quarantine_table(spark, output_dir).read()) == [
        ("Počet řádků: 4",)
    ]
    violation_counts = dict(
        collect_sorted_rows(
            spark.read.parquet(f"{output_dir}/audit"), "rule", "n_violations"
        )
    )
    assert violation_counts.pop("closed_without_date") == 0
    assert list(violation_counts.values()) == [1] * 5
