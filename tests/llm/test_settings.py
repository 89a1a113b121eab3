import pyarrow as pa

from cellwake.llm import queries, simhash
from cellwake.llm.batches import map_text_batches
from cellwake.llm.settings import (
    SETTINGS,
    ARROW_BATCH_BYTES,
    ARROW_BATCH_BYTES_SETTING,
    configure_session,
)
from cellwake.workspace import materialize


def create_long_texts(session):
    return session.range(0, 200, numPartitions=1).selectExpr(
        "repeat('x', 100000) AS text"
    )


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    def get_batch_size(texts, batch):
        return [pa.repeat(batch.get_total_buffer_size(), len(texts))]

    sizes = map_text_batches(
        create_long_texts(configure_session(spark.newSession())),
        get_batch_size,
        "bytes long",
    ).collect()
    assert (
        len(sizes) == 200 and max(row.bytes for row in sizes) < 1.1 * ARROW_BATCH_BYTES
    )


def test_configure_session_preserves_custom_arrow_batch_limit(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_BYTES_SETTING, "32m")
    assert configure_session(session).conf.get(ARROW_BATCH_BYTES_SETTING) == "32m"


def test_only_entry_points_modify_session_config(spark, small_warehouse):
    session = spark.newSession()
    initial_conf = session.conf.getAll
    materialize(
        create_long_texts(session).select(simhash.compute_simhash("text").alias("bits"))
    )
    assert session.conf.getAll == initial_conf
    queries.language_id(session, small_warehouse)
    assert session.conf.getAll == initial_conf | SETTINGS
