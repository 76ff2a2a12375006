"""Tests for quoted CSV ingestion. All input files, including the malformed ones, are synthetic."""

from __future__ import annotations

import csv
import random

import numpy as np
import pandas as pd

from tests.comparison import read_output_table
from wearline.plans.ingest import quoted_csv_ingest
from wearline.sources.deliveries import HEADERS_BY_COLUMN


def test_quoted_field_parsing_matches_pandas(spark, tmp_path):
    rng = random.Random(0)
    landing_dir = tmp_path / "new files"
    dialects = {
        "Processed_Train_001.csv": (csv.QUOTE_ALL, "\n", "utf-8"),
        "dépôt 1+1%/Processed_Test_002.csv": (csv.QUOTE_MINIMAL, "\r\n", "utf-8-sig"),
        "b/Processed_Test_002.csv": (csv.QUOTE_ALL, "\r\n", "utf-8-sig"),
    }
    for path, (quoting, line_terminator, encoding) in dialects.items():
        fragments = ["a", "é ", ",", '"', "\n", "\r\n", "\\"]
        notes = [
            "".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(6000)
        ]
        source_pdf = pd.DataFrame(
            {name: [rng.gauss() for _ in notes] for name in HEADERS_BY_COLUMN.values()}
        ).mask(lambda x: x > 1)
        source_pdf = source_pdf.assign(
            ID=7, Cycle=range(len(notes)), Note=notes, Depot="x,y"
        )
        source_pdf = source_pdf.sample(frac=1, axis=1, random_state=len(path))
        (landing_dir / path).parent.mkdir(parents=True, exist_ok=True)
        source_pdf.to_csv(
            landing_dir / path,
            index=False,
            quoting=quoting,
            lineterminator=line_terminator,
            encoding=encoding,
        )
    (landing_dir / "readme.txt").write_text("ID,Cycle\n1,1\n")

    loaded_pdf = (
        quoted_csv_ingest(spark, str(landing_dir), str(tmp_path / "out"))
        .toPandas()
        .sort_values("cycle_no")
    )
    assert set(loaded_pdf.file_path) == set(dialects) and loaded_pdf.issue.isna().all()
    for path, actual in loaded_pdf.groupby("file_path"):
        expected = pd.read_csv(landing_dir / path, float_precision="round_trip")
        np.testing.assert_array_equal(
            actual[list(HEADERS_BY_COLUMN)], expected[list(HEADERS_BY_COLUMN.values())]
        )
        assert actual.note.fillna("").tolist() == expected.Note.fillna("").tolist()
    counts_df = (
        read_output_table(spark, tmp_path / "out" / "fleet")
        .groupBy("dataset_id", "split")
        .count()
    )
    assert sorted(map(tuple, counts_df.collect())) == [
        (1, "train", 6000),
        (2, "test", 12_000),
    ]


def test_malformed_records_are_quarantined_without_failing_ingest(spark, tmp_path):
    issues_by_record = {
        '1,2,"few"': "field_count",
        '1,3,"many\nlines",4,5,': "field_count",
        '"one, lone field"': "field_count",
        "," * 30_000: "field_count",
        '-1,4,"key",4,5': "bad_key",
        "ID,Cycle,Note,RUL,RUL": "bad_key",
        ",,,,": "bad_key",
        '1,5,"comma","4,5",5': "bad_number",
        "1,6,huge,1e999,5": "bad_number",
    }
    lines = [
        "ID,Cycle,Note,RUL,RUL",
        '1,1,NA,"+.5e1",ignored',
        "",
        *issues_by_record,
        " \r",
        "1,7,last,,",
        '1,8,"never closed,1,1',
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "any name.csv").write_text("\n".join(lines))
    (tmp_path / "in" / "empty.csv").write_text("")
    rows = quoted_csv_ingest(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    ).collect()
    valid_rows = sorted(
        (row.cycle_no, row.note, row.rul, row.sensor2) for row in rows if not row.issue
    )
    assert valid_rows == [(1, None, 5.0, None), (7, "last", None, None)]
    assert all(
        set(row[3:]) == {None} for row in rows if row.issue
    ) and "many\nlines" in {row.note for row in rows}
    quarantined = {
        row.record_text: row.issue
        for row in read_output_table(spark, tmp_path / "out" / "quarantine").collect()
    }
    assert quarantined == {**issues_by_record, lines[-1]: "field_count"}
