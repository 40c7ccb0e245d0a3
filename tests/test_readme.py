"""Test that the operator examples in the README run as written."""

import re
from pathlib import Path

from tests.comparing import assert_rows


def test_readme_operator_examples(spark):
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    namespace = {"spark": spark}
    exec(re.search(r"```python\n(from pyspark.*?)```", readme, re.DOTALL)[1], namespace)
    over_limit_df = namespace["excess"].updates(
        namespace["limits"], namespace["charges"]
    )
    assert_rows(over_limit_df.select("seq", "result"), [(3, 20.0)])
