"""Tests for CSV export ingestion against Python's ``csv`` module. All malformed files are synthetic."""

import csv
import gzip
import io
import os
import random

import pyarrow.parquet as pq
import pytest

from shelfpulse.functions.cells import MISSING_MARKERS
from shelfpulse.queries import files
from shelfpulse.sources import csv_blocks
from shelfpulse.sources.archive import REQUIRED_COLUMNS, unpack_files
from shelfpulse.sources.csv_exports import CsvExports
from tests.builders import settings, write_shop_dataset
from tests.comparison import assert_same_rows, run_reference_query

COLUMNS = ["a", "b", "c"]
EDGE_CASE_CSV_CONTENTS = [
    'a,b,c\n1,"x,y","say ""hi"""\n2,"two\nlines\n\nmore",back\\\n#3, padded ,"\\"\n',
    '\ufeff"c",,extra,a\r\n"one\r\ntwo",0,0,NA\r\n\r\n"N/A",0,0,"last"\r\nshort\r\n,,,\r\n9,0,0,no line end',
    'A,b\n\n1,5" wide\n  \n""\n2,mixed\r\n3,"\n"\n',
    "",
    "a,b,c",
    'a,b,c\n"\r",,\n2,y,"tail\r"\r\n3,"NA\r"\n',
    '"a\n","b\r",c\r\n1,2,3\r\n',
    '\n"line\nbreak",a\nx,美😍\n',
    ",".join([*(f"filler{i}" for i in range(70)), "b"])
    + "\n"
    + "," * 70
    + "far right\n",
]


def parse_csv(content):
    """Parse CSV content and return its header and records."""
    rows = csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline=""))
    header, *records = [row for row in rows if row] or [[]]
    return header, records


def parse_expected_rows(contents, columns):
    rows = []
    for file_id, content in contents.items():
        header, records = parse_csv(content)
        for record_no, record in enumerate(records, start=1):
            cells = (dict(zip(header, record)).get(name) for name in columns)
            rows.append(
                (
                    file_id,
                    record_no,
                    *(None if cell in MISSING_MARKERS else cell for cell in cells),
                )
            )
    return sorted(rows)


def write_files(output_dir, contents):
    paths = [output_dir / f"export {i} [50%+].csv" for i in range(len(contents))]
    for path, content in zip(paths, contents):
        path.write_bytes(content.encode())
    return [str(path) for path in paths]


def collect_in_ingest_order(records_df):
    return [
        tuple(row)
        for row in records_df.orderBy("ingest_order").drop("ingest_order").collect()
    ]


@pytest.mark.parametrize("block_bytes", [1_000_000, 60])
def test_reads_edge_case_files(spark, tmp_path, block_bytes):
    spark_conf = {
        "spark.sql.files.maxPartitionBytes": str(block_bytes),
        "spark.sql.files.maxPartitionNum": "3",
    }
    with settings(spark, spark_conf):
        records_df = CsvExports(
            spark, write_files(tmp_path, EDGE_CASE_CSV_CONTENTS)
        ).read(COLUMNS)
    expected = parse_expected_rows(dict(enumerate(EDGE_CASE_CSV_CONTENTS)), COLUMNS)
    assert collect_in_ingest_order(records_df) == expected
    assert sorted(row.ingest_order for row in records_df.collect()) == list(
        range(1, len(expected) + 1)
    )


@pytest.mark.parametrize("block_bytes", [37, 500, 1_000_000])
def test_random_csv_matches_reference_regardless_of_block_boundaries(
    spark, tmp_path, block_bytes
):
    rng = random.Random(block_bytes)
    fragments = ['"', ",", "\n", "\r\n", "\r", " ", "\\", "\x00", "é", "word"]
    buffer = io.StringIO()
    buffer.write("b,a,c\n")
    for _ in range(120):
        cells = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in COLUMNS]
        csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"])).writerow(cells)
        buffer.write(rng.choice(["", "", "\n", '7" pan,x,y\n']))
    spark_conf = {"files.maxPartitionBytes": block_bytes, "files.maxPartitionNum": 6}
    spark_conf["execution.arrow.maxRecordsPerBatch"] = 7
    with settings(
        spark, {f"spark.sql.{name}": str(value) for name, value in spark_conf.items()}
    ):
        records_df = CsvExports(spark, write_files(tmp_path, [buffer.getvalue()])).read(
            COLUMNS
        )
    assert collect_in_ingest_order(records_df) == parse_expected_rows(
        {0: buffer.getvalue()}, COLUMNS
    )


def test_unterminated_quote_error_reports_record_and_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_blocks, "RUNAWAY_RECORD_BYTES", 100)
    with pytest.raises(ValueError, match="record 2 of .*export.* is not closed"):
        CsvExports(spark, write_files(tmp_path, ['a\n1\n"2\n' + "more\n" * 30]))


def test_file_ids_determine_ingest_order(spark, tmp_path):
    first_path, second_path = write_files(tmp_path, ["a\n1\n2\n", "a\n3\n"])
    records_df = CsvExports(
        spark, {9_000_000_000: first_path, -5: f"file://{second_path}"}
    ).read(["a"])
    assert collect_in_ingest_order(records_df) == [
        (-5, 1, "3"),
        (9_000_000_000, 1, "1"),
        (9_000_000_000, 2, "2"),
    ]


def test_reads_gzip_file_from_relative_path(spark, tmp_path):
    (tmp_path / "export.csv.gz").write_bytes(gzip.compress("\ufeffb,a\n1,2\n".encode()))
    exports = CsvExports(spark, [os.path.relpath(tmp_path / "export.csv.gz")])
    assert exports.columns == {"a", "b"}
    assert collect_in_ingest_order(exports.read(COLUMNS)) == [(0, 1, "2", "1", None)]


def test_error_lists_all_missing_files(spark, tmp_path):
    paths = [
        f"{tmp_path}/gone.csv",
        *write_files(tmp_path, ["a\n"]),
        f"{tmp_path}/lost.csv",
    ]
    with pytest.raises(FileNotFoundError, match=r"gone\.csv, .*lost\.csv"):
        CsvExports(spark, paths)


def test_rejects_hidden_file_that_spark_would_skip(spark, tmp_path):
    (tmp_path / "_export.csv").write_text("a\n1\n")
    with pytest.raises(ValueError, match=r"_export\.csv"):
        CsvExports(spark, [f"{tmp_path}/_export.csv"])


def test_error_lists_required_columns_missing_from_all_files(spark, tmp_path):
    header = (
        ",".join(REQUIRED_COLUMNS["reviews"])
        .replace("rating", "Rating")
        .replace(",price_usd", "")
    )
    with pytest.raises(ValueError, match="reviews: rating, price_usd"):
        files.load_review_files(
            spark, write_shop_dataset(tmp_path, csv_files=[{"content": header}])
        )


def read_archived_files(data_dir, kind):
    rows = pq.read_table(f"{data_dir}/csv_files.parquet").to_pylist()
    return {row["file_id"]: row["content"] for row in rows if row["kind"] == kind}


@pytest.mark.parametrize(
    ("kind", "load"),
    [("products", files.load_product_files), ("reviews", files.load_review_files)],
)
def test_loads_archived_files(spark, data_dir, kind, load):
    expected = parse_expected_rows(
        read_archived_files(data_dir, kind), REQUIRED_COLUMNS[kind]
    )
    assert sorted(map(tuple, load(spark, data_dir).collect())) == expected


def test_prepare_data_matches_reference_query_on_parsed_records(
    spark, data_dir, tmp_path
):
    tables = {
        f"raw_{kind}": [
            dict(zip(columns, row[2:]))
            for row in parse_expected_rows(read_archived_files(data_dir, kind), columns)
        ]
        for kind, columns in REQUIRED_COLUMNS.items()
    }
    assert_same_rows(
        files.prepare_data(spark, data_dir),
        run_reference_query("product_features", write_shop_dataset(tmp_path, **tables)),
    )


def test_column_check_reports_missing_and_extra_columns(spark, data_dir, tmp_path):
    archive = [
        {"kind": "products", "content": content}
        for content in [*EDGE_CASE_CSV_CONTENTS, '"a""b",rating,rating']
    ]
    for kind in REQUIRED_COLUMNS:
        archive += [
            {"kind": kind, "content": content}
            for content in read_archived_files(data_dir, kind).values()
        ]
    dataset_dir = write_shop_dataset(
        tmp_path, csv_files=[*archive, {"kind": "invoices", "content": "a\n"}]
    )
    report_rows = (
        files.check_file_columns(spark, dataset_dir).orderBy("file_id").collect()
    )
    for row, file in zip(report_rows, archive, strict=True):
        (header, records), required = parse_csv(file["content"]), set(
            REQUIRED_COLUMNS[file["kind"]]
        )
        missing = sorted(required - set(header))
        extra = sorted(set(header) - required)
        assert tuple(row)[3:] == (len(records), missing, extra, not missing)


def test_unpack_files_limits_directory_count_and_preserves_file_ids(spark, tmp_path):
    n_cores = spark.sparkContext.defaultParallelism
    file_ids = random.Random(0).sample(range(-(10**12), 10**12), 12 * n_cores)
    rows = [(file_id, "products", f"a\n{file_id}") for file_id in file_ids] + [
        (0, "products", "")
    ]
    archive_df = spark.createDataFrame(
        rows, "file_id long, kind string, content string"
    )
    output_dir = unpack_files(archive_df, "products", str(tmp_path / "files"))
    output_paths = list((tmp_path / "files").glob("*/*"))
    assert (
        len(output_paths) == len(rows)
        and len({path.parent for path in output_paths}) <= n_cores
    )
    records = (
        CsvExports(spark, output_dir).read(["a"]).orderBy("ingest_order").collect()
    )
    assert [(row.file_id, row.a) for row in records] == [
        (file_id, str(file_id)) for file_id in sorted(file_ids)
    ]
