import pytest


@pytest.fixture(scope="session")
def spark(spark):
    """An isolated session, because the corpus queries modify the session configuration."""
    return spark.newSession()
