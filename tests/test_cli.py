"""Test the CLI commands that list queries, run them and show their results."""

import pytest

from podium.cli import main
from podium.plans import catalog


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(catalog())
    assert all(line.endswith(".") for line in lines)


@pytest.mark.parametrize(
    "command, shown",
    [
        (["query", "most_used_language", "{}"], "|language|submissions|position|"),
        (["sql", "{}", "SELECT max(year) AS latest FROM awards"], "|2020  |"),
    ],
)
def test_show_prints_stored_result(spark, small_dir, tmp_path, capsys, command, shown):
    main([*(arg.format(small_dir) for arg in command), "--output", str(tmp_path)])
    main(["show", str(tmp_path)])
    assert shown in capsys.readouterr().out


def test_rejects_unknown_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "anywhere"])
    assert "invalid choice" in capsys.readouterr().err
