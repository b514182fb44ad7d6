"""The command line lists its commands and rejects unknown ones."""

import pytest

from skyfold.__main__ import main


def test_help_lists_commands(capsys):
    with pytest.raises(SystemExit) as exit_info:
        main(["--help"])
    assert exit_info.value.code == 0
    out = capsys.readouterr().out
    for command in ("scheduled-run", "extract", "refresh", "ingest"):
        assert command in out


def test_unknown_feed_is_refused():
    with pytest.raises(SystemExit):
        main(["extract", "nowhere", "/tables", "/root"])
