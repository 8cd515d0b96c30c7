"""The whole refresh, where a study has nothing to learn from."""

import pytest

from casewise.plans import refresh
from casewise.sources.modules import read_module


def test_a_missing_model_stops_the_refresh(spark, small_dir, tmp_path):
    # Made up for the test: the modules of the smallest tables without any row.
    for name in ("births", "birth_extras", "respondents", "violence_items"):
        read_module(spark, small_dir, name).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    with pytest.raises(RuntimeError, match="no model could be trained for"):
        refresh.refresh(spark, str(tmp_path), f"{tmp_path}/out")
