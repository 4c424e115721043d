"""The command line runs the generator, the load and the scheduled run end to end.

The users are synthetic or made up for the tests.
"""

from __future__ import annotations

import os

import pytest

from signup_analytics.__main__ import main
from signup_analytics.sources.tables import read_table_at


def test_generate_load_and_run(spark, data_root, scratch):
    data = f"{scratch}/data"
    main(["generate", "--name-pool", f"{data_root}/sf0.001/name_pool.parquet", "--out", data, "-n", "50",
          "--start", "2024-01-01T00:00:00", "--end", "2024-01-31T00:00:00", "--locale", "en_US", "fr_FR"])
    loaded = main(["load", "--landing", data, "--table", f"{scratch}/users"])
    assert loaded["appended"] == 50 and loaded["quarantined"] == 0
    again = main(["run", "--landing", data, "--table", f"{scratch}/users", "--quarantine", f"{scratch}/q",
                  "--purged-table", f"{scratch}/users2", "--as-of", "2024-01-31"])
    assert again["appended"] == 0 and again["quarantined"] == 50
    assert len(again["reports"]["signups_per_day"]) == 10
    assert again["kept"] + again["deleted"] == 50
    assert read_table_at(spark, f"{scratch}/users2").count() == again["kept"]
