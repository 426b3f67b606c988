"""End-to-end CLI tests, from initial setup to export."""

import pytest
from pyspark.sql.types import StructType

from tests.hospital import edit
from tests.support import append_table_file, rows_of
from wardsift.cli.main import main
from wardsift.errors import SOURCE_EXCEPTIONS
from wardsift.model.declarations import BIGINT, columns
from wardsift.model.entities import PATIENTS, REGISTER
from wardsift.model.source import EDIT_EVENTS
from wardsift.plans.review.register import decisions
from wardsift.plans.review.worklists import PUBLISHED_SIZES
from wardsift.sources.mart import Mart


def test_end_to_end_workflow(spark, hospital, tmp_path, capsys):
    source_args = ["--source", str(hospital.folder)]
    mart_args = ["--mart", str(tmp_path / "new")]

    def get_worklist_sizes():
        return dict(rows_of(Mart(spark, mart_args[1]).read(PUBLISHED_SIZES)))

    assert (
        main(["sync", *source_args, *mart_args]) == 1
    ), "without setup, every unit is unknown"
    assert main(["setup", *source_args, *mart_args]) == 0
    assert (
        main(
            [
                "run",
                *source_args,
                *mart_args,
                "--run-at",
                "2027-01-01",
                "--day",
                "2027-02-28",
            ]
        )
        == 0
    )
    assert get_worklist_sizes() == {"pending": 3, "included": 0, "excluded": 0}

    main(["edits", *source_args, *mart_args])
    main(["refresh", *mart_args])
    assert get_worklist_sizes() == {"pending": 2, "included": 1, "excluded": 0}

    main(
        ["report", "worklist-counts", *mart_args, "--output", str(tmp_path / "counts")]
    )
    assert rows_of(spark.read.parquet(str(tmp_path / "counts"))) == [(3, 2, 1, 0, 0)]

    filter_args = [
        "--text",
        "icu",
        "starts_with",
        "UNIT",
        "--admitted-after",
        "2026-04-30",
    ]
    output_path = str(tmp_path / "listed")
    main(
        [
            "list",
            "pending",
            *mart_args,
            *filter_args,
            "--sort",
            "icu",
            "desc",
            "--output",
            output_path,
        ]
    )
    assert rows_of(spark.read.parquet(output_path), "list_rank", "patient_id") == [
        (1, 3),
        (2, 2),
    ]

    main(
        [
            "sql",
            *mart_args,
            "SELECT last_name FROM patients JOIN register USING (patient_id)",
        ]
    )
    assert "Zorn" in capsys.readouterr().out

    main(["export", *mart_args, str(tmp_path / "export")])
    exported_df = spark.read.parquet(capsys.readouterr().out.strip())
    assert rows_of(exported_df, "patient_id", "social_security") == [(1, "C12")]


def test_rejects_edits_if_any_file_is_missing_registered_column(hospital):
    partial_schema = StructType(
        [field for field in EDIT_EVENTS.schema if field.name != "registered"]
    )
    append_table_file(
        hospital.folder, EDIT_EVENTS.name, partial_schema, [edit(1, "Nein", seq=900)]
    )
    hospital.sync(PATIENTS)
    with pytest.raises(SOURCE_EXCEPTIONS, match="lacks the column registered"):
        main(["edits", "--source", str(hospital.folder), "--mart", hospital.mart.root])
    assert not hospital.mart.table(REGISTER).exists()


@pytest.mark.parametrize(("last_decision", "merged"), [("Nein", ""), ("", "Ja")])
def test_replaying_edit_log_preserves_merged_decision(
    hospital, tmp_path, last_decision, merged
):
    path_args = ["--source", str(hospital.folder), "--mart", hospital.mart.root]
    groups = [{"patient_id": patient_id, "person_id": 99} for patient_id in (1, 2)]
    append_table_file(
        tmp_path, "groups", columns(patient_id=BIGINT, person_id=BIGINT), groups
    )
    hospital.add(EDIT_EVENTS, edit(2, last_decision))
    hospital.sync(PATIENTS)

    main(["merge", *path_args, "--groups", str(tmp_path / "groups.parquet")])
    main(["edits", *path_args])
    assert rows_of(decisions(hospital.mart.read(REGISTER))) == [(1, merged)]

    hospital.add(EDIT_EVENTS, edit(2, "Nein"))
    main(["edits", *path_args])
    assert rows_of(decisions(hospital.mart.read(REGISTER))) == [(1, "Nein")]


def test_missing_mart_option_is_usage_error(spark, capsys):
    with pytest.raises(SystemExit):
        main(["refresh"])
    assert "--mart is needed" in capsys.readouterr().err
