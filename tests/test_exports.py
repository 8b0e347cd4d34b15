"""CSV exports keep every text as it was."""

import pytest

from ridemart.sources.exports import read_export, write_csv_export

RIDER = "rider_id long, first string, last string, address string, birthday string, account_start_date string, account_end_date string, is_member string"
# Made-up texts with all that CSV can trip over.
TEXTS = [' say "hi", you ', "two\nlines", "cr\rlf\r\n", "back\\slash", '"', '""', ",", " ", '\\"', "#1", "Zoë\t", "'", "\n"]


def test_texts_come_back_unchanged(spark, tmp_path):
    rows = [(k, text, TEXTS[k - 1], None, "", "x", text, "1") for k, text in enumerate(TEXTS)]
    path = str(tmp_path / "riders.csv")
    write_csv_export(spark.createDataFrame(rows, RIDER).repartition(3), path, "riders")
    got = sorted((int(r[0]), *r[1:]) for r in read_export(spark, path, "riders", "csv").collect())
    assert got == [tuple(v if v != "" else None for v in r) for r in rows]


@pytest.mark.parametrize("multi_line", [True, False])
def test_quotes_inside_one_line(spark, tmp_path, multi_line):
    path = tmp_path / "stations.csv"
    path.write_text('1,"Park ""North"", gate 2", 41.5,-87\n2,,,\n')
    rows = [tuple(r) for r in read_export(spark, str(path), "stations", "csv", multi_line=multi_line).collect()]
    assert rows == [("1", 'Park "North", gate 2', " 41.5", "-87"), ("2", None, None, None)]
