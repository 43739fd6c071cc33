"""Test Spark session configuration: enforced settings and overridable defaults."""

from types import SimpleNamespace

from docklane.session import configure


class FakeRuntimeConfig(dict):
    """Dict-backed fake of a Spark session's runtime configuration."""

    set = dict.__setitem__


def configure_fake_session(
    master: str, cores: int, user_conf: dict[str, str]
) -> FakeRuntimeConfig:
    context = SimpleNamespace(master=master, defaultParallelism=cores)
    return configure(
        SimpleNamespace(conf=FakeRuntimeConfig(user_conf), sparkContext=context)
    ).conf


def test_only_time_zone_overrides_user_config():
    user_conf = {
        "spark.sql.session.timeZone": "Asia/Tokyo",
        "spark.sql.shuffle.partitions": "7",
    }
    settings = configure_fake_session("yarn", 1000, user_conf)
    assert settings["spark.sql.session.timeZone"] == "UTC"
    assert settings["spark.sql.shuffle.partitions"] == "7"


def test_shuffle_partitions_scale_with_core_count():
    sessions = [("local[8]", 8), ("yarn", 2), ("yarn", 8000)]
    partition_counts = [
        configure_fake_session(*session, {})["spark.sql.shuffle.partitions"]
        for session in sessions
    ]
    assert partition_counts == ["8", "200", "32000"]
