"""Test that the README example prints its documented output."""

import re
from pathlib import Path


def test_readme_example_prints_documented_output(spark, capsys):
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    blocks = dict(
        re.findall(r"^```(python|text)\n(.*?)^```", readme, re.DOTALL | re.MULTILINE)
    )
    exec(blocks["python"], {})
    assert capsys.readouterr().out.strip() == blocks["text"].strip()
