"""Check after every Spark test that the corpus operators restored the session configuration."""

import pytest

from prodrome.runtime import EARLY_SHUFFLE_CLEANUP

_OVERRIDDEN_CONF_KEYS = (
    "spark.sql.execution.arrow.maxBytesPerBatch",
    *EARLY_SHUFFLE_CLEANUP,
)


@pytest.fixture(autouse=True)
def settings_stay(request):
    spark = (
        request.getfixturevalue("spark") if "spark" in request.fixturenames else None
    )
    original_conf = (
        {key: spark.conf.get(key, None) for key in _OVERRIDDEN_CONF_KEYS}
        if spark
        else {}
    )
    yield
    assert {key: spark.conf.get(key, None) for key in original_conf} == original_conf
