"""Staged feeds read the same from CSV as from the DataFrame they were written from."""

import os

from churnlens.sources.staging import read_staged
from tests.compare import normalise_rows
from tests.conftest import staged_frame


def test_csv_round_trip_keeps_blanks_and_nulls(spark, scratch_dir):
    # Made-up account rows, with a blank, a padded value and NULLs.
    rows = [
        ("a1", "Acme", "Retail", " US ", "2023-01-31", "", "Basic", "10", "1", "0"),
        ("a2", None, "Media", "DE", "n/a", "ads", None, "1,200", "true", None),
    ]
    df = staged_frame(spark, "stg_accounts", rows)
    (
        df.write.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(os.path.join(scratch_dir, "stg_accounts.csv"))
    )
    back = read_staged(spark, scratch_dir, "stg_accounts", fmt="csv")
    assert back.schema == df.schema
    assert normalise_rows([tuple(r) for r in back.collect()]) == normalise_rows([tuple(r) for r in df.collect()])


def test_json_round_trip(spark, scratch_dir):
    # Made-up ticket rows, one with NULLs and a padded priority.
    rows = [
        ("t1", "a1", "2023-07-01", "2023-07-02 00:30:00", "24", " URGENT ", "5", None, "0"),
        ("t2", None, "2023-07-03", None, "", "low", None, "4", "1"),
    ]
    df = staged_frame(spark, "stg_support_tickets", rows)
    df.write.json(os.path.join(scratch_dir, "stg_support_tickets.json"))
    back = read_staged(spark, scratch_dir, "stg_support_tickets", fmt="json")
    assert normalise_rows([tuple(r) for r in back.collect()]) == normalise_rows([tuple(r) for r in df.collect()])
