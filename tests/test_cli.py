"""The command-line runner lists and runs jobs."""

import pytest

from likelens.__main__ import main
from likelens.jobs import JOBS


def test_list(capsys):
    assert main(["--list"]) == 0
    assert capsys.readouterr().out.split() == sorted(JOBS)


def test_every_job_is_callable():
    assert all(callable(job) for job in JOBS.values()) and len(JOBS) >= 60


def test_refuses_options_that_a_job_does_not_take(capsys):
    with pytest.raises(SystemExit):
        main(["word_count", "folder", "--as-of", "2024-01-01"])
    assert "takes no --as-of" in capsys.readouterr().err
