"""Tests for streaming jobs across restarts and duplicate deliveries."""

import json
import os
from dataclasses import replace

import pytest
from tallyhouse.sources import listing
from tallyhouse.sources.listing import HiddenFilesError
from tallyhouse.sources.responses import land_responses
from tests.support import write_files

RECENT = "2022-12-01T12:00:00Z"
A_YEAR_LATE = "2021-12-01T12:00:00Z"


def test_batched_directory_listing_detects_all_hidden_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(listing, "PATHS_AT_ONCE", 2)
    file_names = "_bank.csv", "bank.csv", "_notes.txt", "deeper/.bank.csv"
    input_dir = write_files(
        tmp_path, {f"{n}/{name}": "x" for n in range(5) for name in file_names}
    )
    (tmp_path / "empty").mkdir()
    with pytest.raises(HiddenFilesError, match="remove 10 file"):
        listing.check_no_hidden_files(spark, input_dir, "*bank*")
