"""Test cleaning on a small synthetic CSV whose rows exercise individual validation rules."""

import pytest

from skytally.operators.cleaning import clean, get_rejected_rows
from skytally.operators.csv_lines import split_lines
from skytally.operators.ordering import sort_by_time
from skytally.plans.cleaning import clean_csv, clean_in_place, clean_with_gaps
from skytally.queries import inputs
from skytally.queries.cleaning import clean_observations
from tests.helpers import collect_column, rows

RAW_CSV = """\
note,id,datetime,state,shape,duration,latitude,longitude
plain,1,03/05/2001 20:30,tx,disk,60,30.0,-97.0
single digits,2,3/5/2001 9:05,ca,light,120,34.0,-118.0
ties with 1,3,03/05/2001 20:30,tx,light,30,31.0,-98.0
"zero longitude, negative duration",4,03/08/2001 00:00,ny,disk,-5,40.0,0.0
hour 24,5,03/05/2001 24:00,wa,oval,10,47.0,-122.0
no such day,6,02/30/2001 10:00,wa,oval,10,47.0,-122.0
no state,7,03/05/2001 21:00,,oval,10,47.0,west
no shape,8,03/05/2001 21:00:30,wa,"",10,47.0,-122.0
zeros,9,03/05/2001 21:00,wa,oval,0,-0.0,-122.0
not a number,10,03/05/2001 21:00,wa,oval,NaN,47.0
,11,03/08/2001 00:45,fl,cigar,1e3,26.0,-80.0
"""


@pytest.fixture
def delivery(tmp_path):
    path = tmp_path / "delivery.csv"
    path.write_text(RAW_CSV)
    return path


def test_clean_rows_are_sorted_by_timestamp(spark, delivery, awkward_dir):
    assert collect_column(clean_csv(spark, str(delivery)), "id") == [2, 1, 3, 4, 11]
    timestamps = collect_column(clean_observations(spark, awkward_dir), "ts")
    assert timestamps == sorted(timestamps)


def test_id_column_is_optional(spark, delivery):
    delivery.write_text(RAW_CSV.replace("note,id,", "note,report.no,"))
    assert len(set(collect_column(clean_csv(spark, str(delivery)), "id"))) == 5
    clean_in_place(spark, str(delivery), single_file=True)
    assert delivery.read_text().startswith(
        "datetime,shape,duration,latitude,longitude\n"
    )


def test_every_row_is_either_clean_or_rejected(spark, awkward_dir):
    raw = inputs.raw(spark, awkward_dir)
    assert clean(raw).count() + get_rejected_rows(raw).count() == raw.count()


def test_clean_in_place_is_idempotent(spark, delivery):
    clean_in_place(spark, str(delivery), single_file=True)
    first_pass = delivery.read_text().splitlines()
    assert first_pass[0] == "id,datetime,shape,duration,latitude,longitude"
    assert {
        "7,2001-03-05 21:00:00,oval,10.0,47.0,west",
        "8,2001-03-05 21:00:30,,10.0,47.0,-122.0",
    } < set(first_pass)
    clean_in_place(spark, str(delivery), single_file=True)
    assert delivery.read_text().splitlines() == first_pass


def test_malformed_quoting_yields_one_row_without_affecting_other_lines(spark):
    lines = ['1,"never closed', '2,a"b,c', '3,"x"y,z', '"', "5,fine"]
    parsed = rows(
        split_lines(
            spark.createDataFrame(
                enumerate(lines), "line_id long, line string"
            ).coalesce(1)
        )
    )
    assert [row[0] for row in parsed] == [0, 1, 2, 3, 4]
    assert parsed[-1][2:5] == ("5", "fine", None)
