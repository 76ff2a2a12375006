from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from wearline.llm.token_ids import WORD_TOKENIZER, get_tokenizer_path
from wearline.session import BROADCAST_BYTES, HOT_KEY_ROWS


@pytest.fixture(scope="session")
def crowded(spark: SparkSession) -> SparkSession:
    """Return a session with a hot key threshold of 100 rows and broadcasting disabled."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS.key, "100")
    session.conf.set(BROADCAST_BYTES.key, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    return session


@pytest.fixture(params=["spark", "crowded"])
def session(request) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return get_tokenizer_path(WORD_TOKENIZER).read_text("utf-8")
