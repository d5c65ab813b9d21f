"""Test the jobs that ingest CSV files. All people and malformed rows are synthetic."""

import math
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from podium.cli import main
from podium.games.jobs import load_editions, run_medal_rankings
from podium.sources.csv_files import infer_types, read_csv, read_csv_text
from podium.sources.stored import PartitionedTable
from tests.helpers import assert_same_rows, collect_rows, read_json_report

ATHLETES_HEADER = (
    "id,name,dob,height(m),weight(kg),sport,country,num_followers,num_articles,personal_best,"
    "event,coach_id"
)
COACHES_HEADER = (
    "id,name,age,years_of_experience,sport,country,contract_id,certification_committee"
)
MEDALS_HEADER = "id,sport,event,year,country,medal"


def write_csv_file(path: Path, *lines: str, line_end: str = "\n") -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(line_end.join(lines).encode())
    return str(path)


def make_athlete_line(
    athlete_id: str, name: str, sport: str = "judo", height: str = "1.8"
) -> str:
    return f"{athlete_id},{name},1990-01-01,{height},70,{sport},india,1,2,3,men's final,c_1"


@pytest.fixture
def files(tmp_path) -> list[str]:
    return [
        write_csv_file(
            tmp_path / "a.csv",
            ATHLETES_HEADER,
            make_athlete_line("007", '"Bo ""B"", Jr"'),
            line_end="\r\n",
        ),
        write_csv_file(
            tmp_path / "b.csv",
            ATHLETES_HEADER,
            make_athlete_line("7", "ann", "archery", height="tall"),
        ),
        write_csv_file(tmp_path / "c.csv", ATHLETES_HEADER),
        write_csv_file(
            tmp_path / "d.csv", COACHES_HEADER, "C_1,kim,50,9,judo,usa,cc_1,board"
        ),
        write_csv_file(
            tmp_path / "e.csv",
            MEDALS_HEADER,
            "007,judo,men's final,2012,hostia,gold",
            "7,archery,men's final,2016,hostia,bronze",
        ),
    ]


def test_medal_rankings_writes_one_report_and_overwrites_on_rerun(
    spark, files, tmp_path
):
    command = ["medal-rankings", *files, str(tmp_path / "report")]
    main(command)
    assert read_json_report(command[-1]) == [
        {"athletes": ["ANN", 'BO "B", JR'], "coaches": ["KIM"]}
    ]
    write_csv_file(Path(files[-1]), MEDALS_HEADER)
    main(command)
    assert read_json_report(command[-1]) == [{"athletes": [], "coaches": []}]


def test_job_fails_on_missing_file_or_invalid_header(spark, files, tmp_path):
    output_dir = tmp_path / "report"
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run_medal_rankings(
            spark, *files[:-1], str(tmp_path / "missing.csv"), str(output_dir)
        )
    for header in (ATHLETES_HEADER.replace("height(m)", "height"), COACHES_HEADER, ""):
        with pytest.raises(ValueError, match="header"):
            run_medal_rankings(
                spark,
                write_csv_file(tmp_path / "x.csv", header),
                *files[1:],
                str(output_dir),
            )
    assert not output_dir.exists()


def test_validates_header_of_every_file_in_directory(spark, tmp_path):
    write_csv_file(
        tmp_path / "parts/1.csv",
        ATHLETES_HEADER,
        make_athlete_line("1", "ann"),
        make_athlete_line("2", "bo"),
    )
    write_csv_file(
        tmp_path / "parts/2.csv",
        ATHLETES_HEADER.replace("id,name", "name,id"),
        make_athlete_line("cy", "3"),
    )
    with pytest.raises(Exception, match="header does not conform"):
        load_editions(spark, {2012: str(tmp_path / "parts")}, str(tmp_path / "out"))


def test_reloading_year_overwrites_only_its_partition(spark, files, tmp_path):
    output_dir = str(tmp_path / "out")
    loaded_df = load_editions(spark, {2012: files[0], 2016: files[1]}, output_dir)
    assert collect_rows(loaded_df.select("id", "year")) == [("007", 2012)]
    quarantine_table = PartitionedTable(spark, f"{output_dir}/unreadable", "year")
    assert quarantine_table.read().first().unreadable_row == make_athlete_line(
        "7", "ann", "archery", "tall"
    )

    corrected_path = write_csv_file(
        tmp_path / "corrected.csv", ATHLETES_HEADER, make_athlete_line("7", " ann ")
    )
    main(["load-athletes", "2016", corrected_path, output_dir])
    athletes_df = PartitionedTable(spark, f"{output_dir}/athletes", "year").read()
    assert_same_rows(
        athletes_df.select("name", "year"), [('BO "B", JR', 2012), (" ANN ", 2016)]
    )
    assert quarantine_table.read().isEmpty()


def test_infers_narrowest_type_that_fits_all_values(spark, tmp_path):
    columns = {
        "int": ["+7", "007", str(-(2**31))],
        "bigint": ["1", "", str(2**31)],
        "double.huge": ["1", "2", str(2**63)],
        "double.mixed": ["1e3", "NaN", "-Infinity"],
        "date": ["2024-02-29", "", "1990-01-01"],
        "string.no_such_day": ["2023-02-29", "", ""],
        "string.date_or_number": ["2024-01-01", "1", ""],
        "string.padded": ["1 ", "2", "3"],
        "string.empty": ["", '""', ""],
    }
    path = write_csv_file(
        tmp_path / "t.csv", ",".join(columns), *map(",".join, zip(*columns.values()))
    )
    assert_same_rows(
        infer_types({"t": read_csv_text(spark, path)}),
        [
            (
                "t",
                name,
                position,
                3,
                sum(value in ("", '""') for value in values),
                name.split(".")[0],
            )
            for position, (name, values) in enumerate(columns.items(), 1)
        ],
    )


def test_read_csv_infers_schema_when_none_is_given(spark, tmp_path):
    (tmp_path / "made_up.csv").write_text(
        "a.b,big,height(m),day,text,none\n"
        '+007,3000000000,1e3,2020-02-29, x ,\n,1,-inf,,"1,""2",""\n'
    )
    typed_df = read_csv(spark, str(tmp_path))
    assert [
        dtype for _, dtype in typed_df.dtypes
    ] == "int bigint double date string string".split()
    assert [tuple(row) for row in typed_df.collect()] == [
        (7, 3_000_000_000, 1000.0, date(2020, 2, 29), " x ", None),
        (None, 1, -math.inf, None, '1,"2', None),
    ]
